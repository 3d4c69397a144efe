"""Positional delimited text: typed fields with the warehouse's null and bad-value rules.

``read_delimited`` / ``delimited_columns`` apply the rules below to any schema
and separator; the rest of the module is the click-log case.

Spark's CSV reader does not fit this format: a leading double quote swallows the
next tab, and an empty field becomes NULL. So lines are read as text and split
with built-in expressions. Rules:

- split at every tab; fields 1-6 are ts, uid, keyword, rank, click_order, url;
- a missing field or a field exactly ``\\N`` is NULL;
- string fields keep their exact text ('' stays '', no trimming, a trailing CR
  stays in the last field);
- rank and click_order are NULL unless they are plain decimal 32-bit integers;
- fields after the sixth are ignored; no line is dropped and none fails the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.values import PLAIN_INT_PATTERN, strict_int

NULL_MARKER = "\\N"
FIELD_SEPARATOR = "\t"
LOG_FIELD_NAMES = ("ts", "uid", "keyword", "rank", "click_order", "url")
INT_FIELDS = ("rank", "click_order")


def split_fields(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.split(value, FIELD_SEPARATOR, -1)


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when(raw != NULL_MARKER, raw)


def _log_field_exprs(value: Column | str) -> list[tuple[str, Column]]:
    return _log_field_exprs_from(split_fields(value))


def _log_field_exprs_from(fields: Column) -> list[tuple[str, Column]]:
    out = []
    for i, name in enumerate(LOG_FIELD_NAMES):
        raw = _field(fields, i)
        out.append((name, strict_int(raw) if name in INT_FIELDS else raw))
    return out


def log_field_columns(value: Column | str = "value") -> list[Column]:
    """The six typed log columns parsed out of one raw line."""
    return [expr.alias(name) for name, expr in _log_field_exprs(value)]


def parse_log_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed log rows, one per input line, keeping ``keep`` columns in front.

    The line is split once into a column that every field reads.
    """
    split = lines.select(*[F.col(k) for k in keep], split_fields(value).alias("_f"))
    return split.select(*keep, *[expr.alias(name) for name, expr in _log_field_exprs_from(F.col("_f"))])


def log_line_problem(value: Column | str = "value") -> Column:
    """The first rule a raw line breaks, or NULL for a valid line.

    Checked in order: 'field_count' if the line does not have exactly six fields
    (an empty line has one); 'bad_rank' / 'bad_click_order' if field 4 / 5 is
    neither '', nor \\N, nor a plain decimal 32-bit integer.
    """
    return _problem_from(split_fields(value))


def _problem_from(fields: Column) -> Column:
    def bad_int(i: int) -> Column:
        raw = F.get(fields, i)
        ok = (raw == "") | (raw == NULL_MARKER) | (raw.rlike(PLAIN_INT_PATTERN) & raw.try_cast("int").isNotNull())
        return ~ok

    return (
        F.when(F.size(fields) != len(LOG_FIELD_NAMES), F.lit("field_count"))
        .when(bad_int(3), F.lit("bad_rank"))
        .when(bad_int(4), F.lit("bad_click_order"))
    )


def quarantine_log_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that do not fit the six-field schema, with the reason."""
    return (lines.select(*keep, log_line_problem(value).alias("reason"), F.col(value).alias("value"))
            .filter(F.col("reason").isNotNull()))


VALID, QUARANTINE = "valid", "quarantine"


def validate_log_lines(lines: DataFrame, value: str = "value",
                       keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line once, with a ``status`` of 'valid' or 'quarantine'.

    Valid lines carry their typed fields; quarantined lines carry the raw
    ``value`` and the ``reason``. Written partitioned by ``status``, one scan of
    the raw lines feeds both the typed table and the quarantine folder.
    """
    # The fields are split once into a column; the checks and the typed fields read it.
    split = lines.select(*keep, F.col(value).alias("_raw"), split_fields(value).alias("_f"))
    checked = split.select(*keep, "_raw", "_f", _problem_from(F.col("_f")).alias("reason"))
    bad = F.col("reason").isNotNull()
    typed = [F.when(~bad, expr).alias(name) for name, expr in _log_field_exprs_from(F.col("_f"))]
    return checked.select(
        *keep, *typed, F.when(bad, F.col("_raw")).alias("value"), "reason",
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(VALID)).alias("status"))


def delimited_columns(value: Column | str, schema: T.StructType, sep: str = FIELD_SEPARATOR,
                      null_marker: str = NULL_MARKER) -> list[Column]:
    """Typed columns of a positional delimited line under ``schema``.

    Field ``i`` of the line feeds the ``i``-th schema field; a missing field or
    one equal to ``null_marker`` is NULL; strings keep their exact text;
    integer fields must be plain decimals in range, other types are cast and
    become NULL when they do not parse. Extra fields are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value
    return _typed_fields(F.split(value, re.escape(sep), -1), schema, null_marker)


def _typed_fields(fields: Column, schema: T.StructType, null_marker: str) -> list[Column]:
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        raw = F.when(raw != null_marker, raw)
        if isinstance(f.dataType, T.StringType):
            typed = raw
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            typed = F.when(raw.rlike(PLAIN_INT_PATTERN), raw.try_cast(f.dataType))
        else:
            typed = raw.try_cast(f.dataType)
        out.append(typed.alias(f.name))
    return out


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = FIELD_SEPARATOR,
                   null_marker: str = NULL_MARKER) -> DataFrame:
    """Read text files under ``path`` as positional delimited rows with ``schema`` (no inference)."""
    lines = spark.read.format("text").load(path)
    split = lines.select(F.split("value", re.escape(sep), -1).alias("_f"))
    return split.select(*_typed_fields(F.col("_f"), schema, null_marker))


def read_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw tab-separated log files into typed columns."""
    lines = spark.read.format("text").load(path)
    return parse_log_lines(lines)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL form of the same parsing rules, used where a catalog view must carry them.
def delimited_fields_sql(schema: T.StructType, sep: str = FIELD_SEPARATOR, null_marker: str = NULL_MARKER,
                         value: str = "value") -> str:
    """A SQL select list applying ``delimited_columns`` rules to the column ``value``."""
    fields = f"split({value}, {_sql_literal(re.escape(sep))}, -1)"
    parts = []
    for i, f in enumerate(schema.fields):
        raw = f"nullif(get({fields}, {i}), {_sql_literal(null_marker)})"
        kind = f.dataType
        if isinstance(kind, T.StringType):
            expr = raw
        elif isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            expr = f"CASE WHEN {raw} RLIKE {_sql_literal(PLAIN_INT_PATTERN)} THEN try_cast({raw} AS {kind.simpleString()}) END"
        else:
            expr = f"try_cast({raw} AS {kind.simpleString()})"
        parts.append(f"{expr} AS `{f.name}`")
    return ", ".join(parts)


def log_fields_sql(value: str = "value") -> str:
    """The click-log line rules as a SQL select list."""
    from quarry.schemas import LOG_FIELDS
    return delimited_fields_sql(LOG_FIELDS, value=value)
