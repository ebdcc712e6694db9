"""The pipeline's stages on a small corpus."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import near_duplicates


def test_stages_take_effect_and_keep_the_columns(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.saved(stage(spark, docs, sample_dir), "test-stage")
        left.append(result.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        docs = result
    assert left[0] > left[1] > left[2] and left[2] >= left[3] == left[4] == left[5] > 0
    assert docs.where("NOT intact").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_tables(spark, sample_dir, name, stage):
    """Null texts, a column that differs from ``text`` in case only, and no rows at all."""
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet").where("doc_id < 200")
    known = sample.select("doc_id", F.lit("the same everywhere").alias("TEXT_"), "text", "n_chars").toDF("doc_id", "TEXT", "text", "n_chars")
    odd = spark.createDataFrame([(-1, "x", None, 0), (None, None, None, None)], ", ".join(f"{n} {t}" for n, t in known.dtypes))
    result = stage(spark, known.unionAll(odd), sample_dir)
    rows = result.collect()
    assert len(rows) > 100
    assert stage(spark, known.limit(0), sample_dir).collect() == []
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == known.columns
        assert {r[1] for r in rows} <= {"the same everywhere", "x", None}


def test_a_text_column_of_another_case_hides_no_duplicates(spark):
    rows = [(i, "same", f"document {i} says something of its own") for i in range(5)] + [(9, "same", "document 0 says something of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, TEXT string, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r[0] for r in kept) == [0, 1, 2, 3, 4]
