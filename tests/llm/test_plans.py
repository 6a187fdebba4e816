"""Test the built-in reports on sample and empty tables, and the pipeline on a synthetic corpus with known defects."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, length, lit

import corpus_pipeline
from tapelake.llm import plans, sql
from tests.builders import make_df, values
from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)

RULE_BASED_PLANS = [
    plans.benchmark_contamination,
    plans.warc_round_trip,
    plans.jaccard_groups,
    plans.line_dedup,
]
MODEL_BASED_PLANS = [plans.perplexity_filter, plans.quality_ranking, plans.language_id]
OTHER_PLANS = [
    plans.sequence_packing,
    plans.passage_dedup,
    plans.main_text,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def share(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("plan", RULE_BASED_PLANS)
def test_plan_matches_reference_sql(spark, sample, plan):
    assert_same_rows(
        plan(spark, sample),
        connect(sample).sql(sql.load_sql(plan.__name__)).to_arrow_table(),
    )


def test_predicts_quality_on_held_out_documents(spark, sample):
    scored_df = (
        plans.quality_ranking(spark, sample)
        .filter("held_out")
        .join(plans.table(spark, sample, "labels"), "doc_id")
    )
    assert share(scored_df, "predicted = quality") > 0.97


def test_predicts_language_on_held_out_documents(spark, sample):
    result_df = (
        plans.language_id(spark, sample)
        .filter("held_out")
        .join(plans.table(spark, sample, "documents"), "doc_id")
    )
    assert share(result_df, "lang_pred = lang AND NOT rejected") > 0.98


def test_perplexity_bands_agree_with_quality_labels(spark, sample):
    scored_df = plans.perplexity_filter(spark, sample).filter("NOT base_failed")
    scored_df = scored_df.join(plans.table(spark, sample, "labels"), "doc_id")
    assert share(scored_df.filter("quality = 1"), "kept") > 0.98
    assert share(scored_df.filter("quality = 0"), "kept") < 0.3


def test_empty_tables_return_no_rows(spark, sample, tmp_path):
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(
            pool.map(
                lambda plan: plan(spark, str(tmp_path)).collect(),
                RULE_BASED_PLANS + MODEL_BASED_PLANS + OTHER_PLANS,
            )
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = prose(900, 8)
    benchmark_text = prose(901, 10)
    rows = [(doc_id, f"{prose(doc_id)}\n{footer}", "north") for doc_id in range(30)]
    rows += [
        (30, prose(30, language="east"), None),
        (31, None, "north"),
        (32, "", None),
        (-1, footer, "north"),
    ]
    rows += [
        (40, prose(40, 30_000), "north"),
        (41, replace_random_words(prose(40, 30_000), 0, 9), "north"),
    ]
    rows += [
        (50, f"{prose(50)} {benchmark_text}", "north"),
        (None, prose(60), None),
        *[(61, prose(61), "north")] * 2,
    ]
    docs_df = add_conflicting_columns(documents(*rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    output_dir = packed_df.inputFiles()[0].rsplit("/", 2)[0]
    remaining_ids = {row[0] for row in rows}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {-1}, {41}, {50}], strict=False
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{stage_name}")
        remaining_ids = remaining_ids - dropped_ids
        assert (stage_df.dtypes, set(values(stage_df, "doc_id"))) == (
            docs_df.dtypes,
            remaining_ids,
        )
    assert values(stage_df.filter(col("text").contains(footer)), "doc_id") == [29]
    assert share(stage_df, "n_chars = length(text) AND score = 'mine'") == 1
    assert values(packed_df.filter("start = 0"), "doc_id") == values(stage_df, "doc_id")


@pytest.mark.parametrize(
    ("stage", "lost"),
    {
        "language_id": [0, 1, 2],
        "line_dedup": [],
        "near_duplicates": [5],
        "decontamination": [6],
        "packing": [],
    }.items(),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, stage, lost
):
    rows = [
        (0, None, None),
        (1, "", "north"),
        (2, " \n", None),
        (None, prose(0), None),
        (3, prose(3, 30_000), "north"),
    ]
    rows += [
        (4, prose(4), "north"),
        (4, prose(4), "north"),
        (5, prose(4), None),
        (6, prose(6), "north"),
    ]
    docs_df = add_conflicting_columns(documents(*rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    benchmark_df = make_df(
        "item_id long, text string", [(1, prose(6, 10)), (None, None), (2, "")]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = run_stage(spark, docs_df, str(tmp_path))
    expected_df = docs_df.filter(~col("doc_id").isin(lost).eqNullSafe(True))
    if stage == "packing":
        assert values(result_df.filter("start = 0"), "doc_id") == values(
            expected_df, "doc_id"
        )
    else:
        assert (result_df.dtypes, values(result_df)) == (
            docs_df.dtypes,
            values(expected_df),
        )
    assert run_stage(spark, docs_df.limit(0), str(tmp_path)).isEmpty()


def test_language_filter_keeps_texts_when_corpus_has_no_labels(spark):
    assert values(
        corpus_pipeline.keep_known_languages(
            spark, documents(prose(0), None, "12"), ""
        ),
        "doc_id",
    ) == [0]
