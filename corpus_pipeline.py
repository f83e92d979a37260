"""Turns raw documents into a training mix: language, repeated lines, near-duplicates, benchmark items, source weights.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table; ``run`` writes
each result to the shared checkpoint location and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import benchmarks, documents, language, lines, mixing
from riskloom.llm.tables import materialize

LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is surely in one of the languages that the table's ``lang`` column names.

    Null and wordless texts go.  Where no document names a language, all stay.
    """
    model = language.fit_languages(spark, docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    found = language.predict_languages(spark, docs, model)
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur elsewhere; those of which nothing is left go."""
    cut = lines.remove_repeated_lines(spark, docs)
    cut = cut.where((F.size("removed_lines") == 0) | (F.length(F.trim("text")) > 0))
    return cut.withColumn("n_chars", F.when(F.size("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return documents.keep_one_of_each(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null texts hold none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(benchmarks.benchmark_matches(spark, docs, items)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and in ``copies`` how often."""
    return mixing.mix_documents(spark, docs).where("copies > 0")


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
