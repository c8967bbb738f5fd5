"""The corpus operators applied to whole tables, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from branchlytics.llm import (language, leaks, manifest, near, negatives, packing, pages, personal, quality, repeats, search, shards,
                              toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document in passages of 400 bytes that occur more than once."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), keep_text=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of each document; the class is named by its least doc_id."""
    return near.near_duplicates(_table(spark, data_dir, "documents")).drop("text_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes that keep equal texts together."""
    return (shards.balanced_shards(_table(spark, data_dir, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def _remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(4) == 2
    return (language.identify_language(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _remainder(5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    return quality.score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return search.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark's test item, with the item."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), leaks.split_items(_table(spark, data_dir, "benchmark")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document; counts and digest cover what the patterns find, ``spans`` all."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal.KINDS),
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    return (pages.main_text(_table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the labels is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(3) == 1
    return toxicity.score_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best rows of other labels just below each positive of every hundredth vector.

    Every seventh vector is moved to the next label first.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, checked against a copy in which a third of the texts lost its capitals."""
    upper = "".join(map(chr, range(65, 91)))
    lowered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    found = manifest.merkle_manifest(_table(spark, data_dir, "documents"), presented={
        "text": F.when(lowered, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))})
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.folded(F.col("presented"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
