"""From raw documents to token ids: a training corpus in five stages.

Each stage takes a session, the documents it is to work on and the folder of the other
tables, and returns a DataFrame, which is written before the next stage reads it. All stages
but the last keep the columns of the documents.

A null text counts as an empty one; it passes every stage but the first, whose model judges it.
Rows that repeat a ``doc_id`` are documents of their own. Columns may differ in case only, and
an empty table passes all stages as one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe, decontaminate, near_duplicates, quality, secrets
from tallyloom.llm.tables import saved
from tallyloom.llm.texts import numbered, position


def _text(docs: DataFrame) -> tuple[DataFrame, Column, Callable[[DataFrame], DataFrame]]:
    """``docs`` under names that can't clash, its text, and a function that brings its names back."""
    names = docs.columns
    plain = numbered(docs)
    return plain, plain[f"c{position(names, 'text')}"], lambda df: df.toDF(*names)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good by a model trained on ``labels``."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, text, named = _text(docs)
    return named(plain.where(quality.quality_score(spark, text, model) >= 0.5))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    plain, text, named = _text(docs)
    for index in decontaminate.passage_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet")):
        plain = plain.where(F.size(decontaminate.leaks(spark, text, index)) == 0)
    return named(plain)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars``, if there, follows the new text."""
    plain, text, named = _text(docs)
    column = f"c{position(docs.columns, 'text')}"
    clean = plain.withColumn(column, secrets.redact(text))
    if "n_chars" in docs.columns:
        counted = f"c{docs.columns.index('n_chars')}"
        clean = clean.withColumn(counted, F.length(column).cast(clean.schema[counted].dataType))
    return named(clean)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and byte ``offsets``, and whether decoding gives the text back."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return bpe.encode_documents(docs, ranks).select("doc_id", "ids", "offsets", "intact")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("secret scan", blank_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
