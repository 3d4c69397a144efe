"""Prepare a training corpus: from raw documents to a weighted mix.

Each stage works on everything that the one before kept, and its result is
written to shared storage before the next one starts, so a run that loses
executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, mixing, neardup, quality, repeats
from quarry.llm.storage import settled, stored

MAX_EPOCHS = 2.0
MIX = 1.5  # words of the mix as a multiple of those that are left
WEIGHTS = (3, 1, 2)


def _with_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Documents with the decision for their id, and the new column that holds it.

    ``decisions`` has ``doc_id`` and other columns, which become one struct. Ids may be
    null, and documents may have columns of any name.
    """
    name = "decision"
    while name in docs.columns:
        name += "_"
    own = decisions.select(F.col("doc_id").alias(f"{name}_id"), F.struct(*[c for c in decisions.columns if c != "doc_id"]).alias(name))
    own = own.dropDuplicates([f"{name}_id"])
    return docs.join(own, docs["doc_id"].eqNullSafe(own[f"{name}_id"])).drop(f"{name}_id"), name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null, empty and very short texts stay. Rows that repeat an id stay if one of them is good.
    """
    judged = settled(spark, lambda: quality.judge_quality(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")), "quality")
    decided, verdict = _with_decisions(docs, judged)
    return decided.filter(f"{verdict}.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows are copies, too.

    Null and empty texts are nobody's copies.
    """
    groups = settled(spark, lambda: neardup.near_duplicates(docs, words=5, percent=80).groupBy("doc_id").agg(
        F.max("kept").alias("kept")), "near-copies")
    decided, verdict = _with_decisions(docs, groups)
    return decided.filter(f"{verdict}.kept").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go.

    Texts that hold none, null and empty ones included, stay as they are.
    """
    cut = settled(spark, lambda: repeats.remove_repeats(docs, with_text=True).filter("n_removed < n_bytes or n_bytes = 0").select(
        "doc_id", "n_removed", F.when(F.col("n_removed") > 0, F.col("text")).alias("text")), "repeats")
    decided, left = _with_decisions(docs, cut)
    text = F.when(F.col(f"{left}.n_removed") > 0, F.col(f"{left}.text")).otherwise(F.col("text"))
    shorter = decided.withColumn("text", text)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast("bigint"))
    return shorter.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages. Null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = settled(spark, lambda: contamination.find_contamination(docs, benchmark).groupBy("doc_id").agg(
        F.max("n_hit").alias("n_hit")), "contamination")
    decided, found = _with_decisions(docs, hits)
    return decided.filter(f"{found}.n_hit = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document that the mix takes in part is taken whole; texts without words are not
    taken. ``repetition`` counts from 1, in place of a column of that name.
    """
    taken = mixing.mix_sources(docs, weights=WEIGHTS, share=MIX, max_epochs=MAX_EPOCHS).select(
        "doc_id", F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times"))
    decided, share = _with_decisions(docs, taken)
    repeated = decided.filter(f"{share}.times > 0")
    return repeated.select(*[c for c in docs.columns if c != "repetition"],
                           F.explode(F.sequence(F.lit(1), f"{share}.times")).alias("repetition"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
