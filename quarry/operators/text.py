"""Word counts and tokenization over text lines (a ``value`` string column).

Counting is a ``groupBy`` over exploded tokens; Spark's partial aggregation
sums each word inside every task first (the combiner of a classic word count),
so even the most frequent word moves as one row per task.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalized_tokens, space_tokens, whitespace_tokens
from quarry.operators.ranking import with_global_position

TOKENIZERS: dict[str, Callable[[Column | str], Column]] = {
    "whitespace": whitespace_tokens,
    "space": space_tokens,
    "normalized": normalized_tokens,
}


def tokenize(lines: DataFrame, tokenizer: str = "whitespace", value: str = "value",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, pos (0-based), word."""
    toks = TOKENIZERS[tokenizer](value)
    return lines.select(*keep, F.posexplode(toks).alias("pos", "word"))


def word_count(lines: DataFrame, tokenizer: str = "whitespace", value: str = "value") -> DataFrame:
    """Distinct tokens with their occurrence counts: word, cnt."""
    words = lines.select(F.explode(TOKENIZERS[tokenizer](value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_word_count(lines: DataFrame, tokenizer: str = "space", value: str = "value") -> DataFrame:
    """Word counts numbered by count descending, then word: pos, word, cnt."""
    counts = word_count(lines, tokenizer, value)
    ranked = with_global_position(counts, [F.desc("cnt"), F.asc("word")])
    return ranked.select("pos", "word", "cnt")


def term_weights(lines: DataFrame, tokenizer: str = "whitespace", document: str = "doc_id", value: str = "value") -> DataFrame:
    """Words that characterise each document: ``document``, word, cnt, docs (that hold the word) and weight.

    The weight is ``cnt * ln(number of documents / docs)``, so a word in every document
    weighs 0. Documents without tokens count as documents. The number of documents is
    counted for each word first and then joined, so a word in all of them meets in no single task.
    """
    words = lines.select(document, F.explode(TOKENIZERS[tokenizer](value)).alias("word"))
    counts = words.groupBy(document, "word").agg(F.count(F.lit(1)).alias("cnt"))
    # Reading cnt here, too, lets both sides of the join share one aggregation.
    spread = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("docs"))
    everything = lines.agg(F.count_distinct(document).cast("double")).scalar()
    return counts.join(spread, "word").select(document, "word", "cnt", "docs", (F.col("cnt") * F.ln(everything / F.col("docs"))).alias("weight"))
