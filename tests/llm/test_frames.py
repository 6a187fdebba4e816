import re

from pyspark.sql.functions import length

from tapelake.llm.frames import row_key, settle, join_results
from tapelake.session import settings
from tests.builders import values
from tests.llm.corpora import documents


def test_join_results_does_not_shuffle_text_column(spark, capsys):
    docs_df = settle(documents("one", "three", None))
    results_df = settle(
        docs_df.filter("doc_id > 0").select(row_key(), length("text").alias("size"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_results(docs_df, row_key(), results_df, lambda x: x).select(
            "doc_id", "size"
        )
        joined_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchange_inputs) == 2
    assert not any("text#" in columns for columns in exchange_inputs)
    assert values(joined_df) == [(0, None), (1, 5), (2, None)]
