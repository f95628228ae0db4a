"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hooplake.llm.storage import materialize_table
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose


def write_tables(spark, data_dir, rows, passage):
    documents = make_corpus(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("bigint")}
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_output_with_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    passage = prose(rng, 4)
    footer = prose(rng, 20).replace("\n", " ")
    body = prose(rng)
    rows = [(n, f"{prose(rng)}\n{footer}") for n in range(12)] + make_edge_case_rows(
        rng
    )
    rows += [
        (20, "BUY!! NOW!! " * 40),
        (21, body),
        (22, f"{footer}\n{body}"),
        (23, f"{prose(rng, 3)} {passage}"),
    ]
    docs = input_df = write_tables(spark, tmp_path, rows, passage)

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize_table(stage(spark, docs, str(tmp_path)), name).rows
        outputs[name] = docs.collect()
    ids = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }

    clean_ids = {*range(12), 21, 9006, 9007, 9008, None, -5, 2**62 + 1}
    assert (
        clean_ids | {22, 23} <= ids["quality_classifier"]
        and not {20, 9001, 9002, 9003} & ids["quality_classifier"]
    )
    assert len(outputs["line_dedup"]) == len(outputs["quality_classifier"])
    assert all(
        footer not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
    )
    assert ids["line_dedup"] - ids["simhash_near_dedup"] == {22}
    assert [
        sum(row.doc_id == i for row in outputs["simhash_near_dedup"])
        for i in (9007, 9008, None)
    ] == [1, 2, 2]
    assert ids["simhash_near_dedup"] - ids["benchmark_decontamination"] == {23}
    assert ids["packing"] == ids["benchmark_decontamination"]


@pytest.mark.parametrize("count", [0, 3])
def test_run_packs_clean_or_empty_corpus(spark, tmp_path, count):
    rng = random.Random(2)
    write_tables(spark, tmp_path, [(n, prose(rng)) for n in range(count)], prose(rng))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(range(count))
