"""Rebuild conversations from messages that quote each other.

Mail and forum archives often lack reply headers, but replies carry the text
they answer behind ``>`` marks. Quoted texts are normalised, hashed and matched
with whole messages, and line by line where only a part is quoted; each message is
linked to the message it answers, and every conversation is listed in reply order
without the quotes. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.operators.ranking import with_global_position

QUOTE_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), r"\r\n|\r|\n")


def own_text(text: str) -> Column:
    """The message without its quoted lines, outer blank lines removed."""
    own = F.filter(_lines(text), lambda line: ~line.rlike(QUOTE_MARKS))
    return F.regexp_replace(F.array_join(own, "\n"), r"\A\s+|\s+\z", "")


def passages(messages: DataFrame, channel: str, key: str, text: str) -> DataFrame:
    """What each message says at each quote ``level`` (0: own words): ``channel``, ``id``, ``level``, ``whole``, ``digest``, ``weight``.

    ``whole`` is 0 for a single line, 1 for all lines of the level, and 2 for these
    together with the lines that they quote in turn. The digest covers lines without
    quote marks, lower-cased and with runs of white space as one space; blank lines
    are left out. The weight is the length.
    """
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))
    plain = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"\s+", " "))
    lines = F.transform(_lines(text), lambda line: F.struct(level(line).alias("level"), plain(line).alias("plain")))
    said = lambda at: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == at), lambda x: x["plain"]), "\n")
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    passage = lambda at, whole, words: F.struct(
        at.alias("level"), F.lit(whole).alias("whole"), F.xxhash64(words, F.length(words), F.lit(whole)).alias("digest"),
        F.length(words).cast("bigint").alias("weight"))
    return (messages.select(F.col(channel).alias("channel"), F.col(key).alias("id"),
                            F.filter(lines, lambda x: x["plain"] != "").alias("lines"))
            .select("channel", "id", F.explode(F.concat(
                F.transform("lines", lambda x: passage(x["level"], 0, x["plain"])),
                F.transform(levels, lambda at: passage(at, 1, said(at))),
                F.transform(levels, lambda at: passage(at, 2, F.concat_ws("\n\n", said(at), said(at + 1)))))).alias("passage"))
            .select("channel", "id", "passage.*"))


def reply_links(messages: DataFrame, channel: str, key: str, text: str) -> DataFrame:
    """``id`` and ``parent`` of every message that quotes an earlier message of its channel.

    The parent is sought in the least nested quotation that is found. A message that
    is quoted whole goes before one of which single lines are quoted, and lines that
    few messages wrote before go before common ones, such as signatures. Of several
    messages with the same words, the latest before the reply counts.
    """
    said = (passages(messages, channel, key, text).filter(F.col("id").isNotNull()).repartition("channel", "digest")
            .groupBy("channel", "digest", "id", "level", "whole").agg(F.max("weight").alias("weight")))
    # A message's quotes come before its own words, so that it never answers itself.
    before = (Window.partitionBy("channel", "digest").orderBy("id", F.desc("level"))
              .rowsBetween(Window.unboundedPreceding, -1))
    wrote = F.when(F.col("level") == 0, F.col("id"))
    found = (said.withColumn("author", F.last(wrote, ignorenulls=True).over(before))
             .withColumn("writers", F.count(wrote).over(before)).filter("level > 0 AND author IS NOT NULL")
             .groupBy("id", "level", "author")
             .agg(F.max("whole").alias("whole"), F.min("writers").alias("writers"), F.sum(F.expr("1000 * weight DIV writers")).alias("weight")))
    best = F.max_by("author", F.struct(-F.col("level"), "whole", -F.col("writers"), "weight", "author"))
    return found.groupBy("id").agg(best.alias("parent"))


def with_roots(links: DataFrame) -> DataFrame:
    """``id``, ``parent``, ``root`` and ``depth`` of every reply.

    Each pass doubles the distance that a message sees towards its root, so the
    passes grow with the logarithm of the longest reply chain. Messages that have
    found their root take no part in later passes.
    """
    columns = ["id", "parent", "root", "depth"]
    climbing = stored(links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).cast("bigint").alias("depth")),
                      "reply-links")
    settled = climbing.limit(0)
    while True:
        above = settled.union(climbing).select(F.col("id").alias("above"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = climbing.join(above, F.col("root") == F.col("above"), "left")
        moved = stored(joined.select("id", "parent", F.coalesce("next", "root").alias("root"),
                                     (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                     F.col("next").isNotNull().alias("moved")), "reply-roots")
        settled = settled.union(moved.filter("not moved").select(columns))
        climbing = moved.filter("moved").select(columns)
        if climbing.isEmpty():
            return settled


def rebuild_conversations(messages: DataFrame, channel: str = "channel", key: str = "message_id",
                          text: str = "text") -> DataFrame:
    """Messages as conversations in reply order, without the quotes.

    Returns one row per input row: ``conversation`` (id of its first message),
    ``position`` (from 1; a reply comes after what it answers, earlier ids first
    among equals), ``depth`` (replies above it), ``message_id``, ``reply_to``
    (null for a first message) and ``text`` (own words only).

    ``key`` orders messages by time. Messages are linked within a ``channel``
    (null is a channel of its own). Messages without text, or whose quotes match
    nothing, begin conversations. Rows that repeat an id share its links and
    follow each other. Rows without an id form one conversation, null. Other
    columns are ignored.
    """
    roots = with_roots(reply_links(messages, channel, key, text)).withColumnRenamed("id", "reply")
    own = messages.select(F.col(key).alias("message_id"), own_text(text).alias("text"))
    joined = own.join(roots, F.col("message_id") == F.col("reply"), "left").select(
        F.coalesce("root", "message_id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", F.col("parent").alias("reply_to"), "text")
    placed = with_global_position(joined, ["conversation", "depth", "message_id", "text"], "place")
    first = placed.groupBy("conversation").agg(F.min("place").alias("first")).withColumnRenamed("conversation", "c")
    return (placed.join(first, F.col("conversation").eqNullSafe(F.col("c")))
            .select("conversation", (F.col("place") - F.col("first") + 1).alias("position"), "depth", "message_id",
                    "reply_to", "text"))
