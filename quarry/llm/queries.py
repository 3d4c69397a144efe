"""The operators of this package applied to whole stored tables.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (alignment, contamination, decisions, language, mixing, neardup, neighbours, quality, repeats,
                        toxicity)
from quarry.llm.storage import stored


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and which items they come from."""
    found = contamination.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return neardup.near_duplicates(_table(spark, base_dir, "documents"), words=4, percent=80)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document for a mix of 1.5 times the corpus, no source repeated more than twice."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2.0)


def _remainder(key: str, parts: int):
    """Part of the documents that a key belongs to, for holding some of them out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training."""
    scored = toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"),
                                     training=_remainder("doc_id", 5) != 0)
    return scored.select("doc_id", F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of training."""
    scored = language.score_language(_table(spark, base_dir, "documents"),
                                     training=F.coalesce(_remainder("doc_id", 10) != 0, F.lit(True)))
    held_out = F.coalesce(_remainder("doc_id", 10) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, *[c for c in scored.columns if c != "doc_id"])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document that strings of earlier documents cover, and a digest of what remains."""
    return repeats.remove_repeats(_table(spark, base_dir, "documents"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are in the corpus."""
    aligned = stored(alignment.align_tokens(_table(spark, base_dir, "documents"), digest=True), "alignment")
    n_links = F.size("links").cast("bigint")
    weighed = alignment.weigh_links(aligned.withColumn("n_links", n_links), alignment.link_counts(aligned))
    return weighed.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed limits and the rules learnt from quality labels."""
    judged, _ = decisions.judge_by_rules(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
