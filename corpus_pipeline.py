"""Cleans a document corpus for training: toxic text, boilerplate, near copies and benchmark leaks
go, and what is left is interleaved by source.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import benchmark_overlap, is_contaminated
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.templates import drop_recurring_lines
from quarry.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, toxicity_score
from quarry.plans.catalog import load_table
from quarry.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = load_table(spark, tables_dir, "labels").where(~is_held_out())
    model = fit_toxicity(docs.where(~is_held_out()), labels)
    return docs.where(toxicity_score(docs["text"], model) < THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without recurring lines; one that held nothing else goes."""
    kept = drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    leaks = benchmark_overlap(docs, load_table(spark, tables_dir, "benchmark")).where(is_contaminated())
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of the mixture, with their slot and block."""
    return mix_sources(docs).orderBy("slot", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mixture", interleave_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
