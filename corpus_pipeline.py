"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is stored
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from branchlytics.llm import leaks, near, packing, personal, quality
from branchlytics.llm.common import free_name, saved

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = free_name(docs, "quality_score")
    scored = quality.score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), score_column=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark's test item."""
    return leaks.drop_leaked(docs, leaks.split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_leaks", keep_unleaked),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
