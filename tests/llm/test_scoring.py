import numpy as np

from tapelake.llm.frames import CachedBroadcast
from tapelake.llm.kneser_ney import LANGUAGE_SHIFT, KeyLayout, Model
from tapelake.llm.scoring import NgramReader, Scorer
from tests.builders import values
from tests.llm.corpora import documents


def test_reads_each_text_once_for_all_fields_and_variants(spark):
    read_count = spark.sparkContext.accumulator(0)

    def read(texts):
        read_count.add(len(texts))
        return (
            texts.data.astype(np.int64),
            texts.bounds,
            {"size": np.diff(texts.bounds)},
        )

    uniform_scorer = Scorer(
        [0, 1 << LANGUAGE_SHIFT],
        CachedBroadcast(spark, Model(KeyLayout(1), alphabet=256, levels=[])),
    )
    scored_df = uniform_scorer.score(
        documents("abc", None, "d"), NgramReader(read, "size long", ["text"])
    )
    assert values(scored_df, "doc_id", "size", "bits") == [
        (0, 3, [24, 24]),
        (1, 0, [0, 0]),
        (2, 1, [8, 8]),
    ]
    assert read_count.value == 3
