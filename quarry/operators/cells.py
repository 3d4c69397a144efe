"""Versioned cell tables as bulk transforms over a mutation log.

A cell table is a DataFrame of mutations ``(seq, row_key, family, qualifier,
ts_ms, op, value)`` with ``op`` one of ``put``, ``delete_version``,
``delete_column`` and ``delete_row`` (the Bigtable model of row, column family,
qualifier and timestamp). Reads resolve visibility with these rules:

1. A put is masked by a ``delete_version`` at its coordinate with an equal
   ``ts_ms``, or by a ``delete_column`` at its coordinate or a ``delete_row`` of
   its row with ``ts_ms`` at or above its own, whatever the arrival order.
2. Of unmasked puts at the same coordinate and ``ts_ms`` the highest ``seq``
   is the version. Every version is retained.
3. A point read returns the newest version of a coordinate.

Plan shape: markers are folded into three summaries (masked versions, column
cut-off, row cut-off) and joined to the keys of the puts, without their values.
The joins are ordinary equi-joins, so adaptive execution can broadcast a
summary that turns out small or split a hot row's partition; nothing holds a
whole row in one task. Winning versions are then hash-aggregated on keys and
their values fetched with one semi-join on the unique ``seq``.
Filters on row keys, families and qualifiers are applied to the mutations
before resolution and reach the Parquet scan; time filters apply to puts only,
because a marker masks whatever its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.binary import escape_bytes

COORD = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("seq", "row_key", "family", "qualifier", "ts_ms", "op", "value")
FIELD_JOIN = "\u0001"


def _op(name: str) -> Column:
    return F.col("op") == name


def narrow(mutations: DataFrame, row_start: str | None = None, row_stop: str | None = None,
           family: str | None = None, qualifier: str | None = None,
           put_ts_from: int | None = None, put_ts_until: int | None = None) -> DataFrame:
    """Keep only mutations that can affect the selected cells.

    Row ranges apply to every mutation (markers are per row). Column filters
    keep row markers. Time bounds ``[put_ts_from, put_ts_until)`` apply to puts.
    """
    out = mutations
    if row_start is not None:
        out = out.filter(F.col("row_key") >= row_start)
    if row_stop is not None:
        out = out.filter(F.col("row_key") < row_stop)
    col_cond = F.lit(True)
    if family is not None:
        col_cond = col_cond & (F.col("family") == family)
    if qualifier is not None:
        col_cond = col_cond & (F.col("qualifier") == qualifier)
    if family is not None or qualifier is not None:
        out = out.filter(_op("delete_row") | col_cond)
    if put_ts_from is not None or put_ts_until is not None:
        ts_cond = F.lit(True)
        if put_ts_from is not None:
            ts_cond = ts_cond & (F.col("ts_ms") >= put_ts_from)
        if put_ts_until is not None:
            ts_cond = ts_cond & (F.col("ts_ms") < put_ts_until)
        out = out.filter(~_op("put") | ts_cond)
    return out


def _puts(m: DataFrame) -> DataFrame:
    return m.filter(_op("put")).select("seq", *COORD, "ts_ms", "value")


def _null_safe(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """A join on ``keys`` in which NULL equals NULL; the keys of ``right`` are not returned."""
    theirs = right.withColumnsRenamed({k: f"_its_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_its_{k}"))
    return left.join(theirs, same, how).drop(*[f"_its_{k}" for k in keys])


def version_keys(mutations: DataFrame) -> DataFrame:
    """Keys of every retained version: seq, row_key, family, qualifier, ts_ms (no values).

    Masking and the same-time tie-break run on keys only, so the joins and
    aggregations move small fixed-width rows; values are fetched once at the
    end by ``seq``. NULL equals NULL in coordinates.
    """
    m = mutations.select(*CELL_COLUMNS)
    puts = m.filter(_op("put")).select("seq", *COORD, "ts_ms")
    masked_versions = m.filter(_op("delete_version")).select(*COORD, "ts_ms").distinct()
    column_cut = (m.filter(_op("delete_column")).groupBy(*COORD)
                  .agg(F.max("ts_ms").alias("_column_cut")))
    row_cut = m.filter(_op("delete_row")).groupBy("row_key").agg(F.max("ts_ms").alias("_row_cut"))
    unmasked = _null_safe(puts, masked_versions, (*COORD, "ts_ms"), "left_anti")
    unmasked = _null_safe(_null_safe(unmasked, column_cut, COORD, "left"), row_cut, ("row_key",), "left")
    unmasked = unmasked.filter((F.col("_column_cut").isNull() | (F.col("ts_ms") > F.col("_column_cut")))
                               & (F.col("_row_cut").isNull() | (F.col("ts_ms") > F.col("_row_cut"))))
    return unmasked.groupBy(*COORD, "ts_ms").agg(F.max("seq").alias("seq"))


def newest_keys(mutations: DataFrame) -> DataFrame:
    """Keys of the newest version per coordinate: row_key, family, qualifier, ts_ms, seq."""
    newest = version_keys(mutations).groupBy(*COORD).agg(F.max(F.struct("ts_ms", "seq")).alias("_newest"))
    return newest.select(*COORD, "_newest.*")


def _with_values(mutations: DataFrame, keys: DataFrame) -> DataFrame:
    """Put rows whose seq is among ``keys``: a semi-join on a unique, evenly spread key."""
    return _puts(mutations.select(*CELL_COLUMNS)).join(keys.select("seq"), "seq", "left_semi")


def versions(mutations: DataFrame) -> DataFrame:
    """Every retained version: seq, row_key, family, qualifier, ts_ms, value."""
    return _with_values(mutations, version_keys(mutations))


def latest(mutations: DataFrame) -> DataFrame:
    """Newest version per coordinate: row_key, family, qualifier, ts_ms, value."""
    return _with_values(mutations, newest_keys(mutations)).select(*COORD, "ts_ms", "value")


def scan(mutations: DataFrame, **narrowing) -> DataFrame:
    """Newest visible value of every selected cell."""
    return latest(narrow(mutations, **narrowing))


def range_scan(mutations: DataFrame, start: str, stop: str) -> DataFrame:
    """Newest visible values for ``start <= row_key < stop`` in byte order."""
    return scan(mutations, row_start=start, row_stop=stop)


def version_scan(mutations: DataFrame, family: str, qualifier: str, now_ms: int,
                 lookback_ms: int = 259_200_000) -> DataFrame:
    """Every retained version of one column with ``now - lookback <= ts_ms < now``."""
    kept = narrow(mutations, family=family, qualifier=qualifier,
                  put_ts_from=now_ms - lookback_ms, put_ts_until=now_ms)
    return versions(kept)


def get(mutations: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer point lookups.

    ``requests``: request_id, row_key, family (NULL: all), qualifier (NULL: all
    of the family), ts_ms (NULL: newest). Row keys match exactly. One row per
    (request, matched coordinate) with a value. Visibility is resolved once, and
    values are fetched for the versions that answer a request.
    """
    relevant = mutations.join(requests.select("row_key").distinct(), "row_key", "left_semi")
    newest = F.col("ts_ms") == F.max("ts_ms").over(Window.partitionBy(*COORD))
    found = version_keys(relevant).withColumn("_newest", newest)
    asked = requests.select("request_id", "row_key", F.col("family").alias("_fam"), F.col("qualifier").alias("_qual"),
                            F.col("ts_ms").alias("_ts"))
    answers = asked.join(found, "row_key").filter(
        (F.col("_fam").isNull() | (F.col("_fam") == F.col("family")))
        & (F.col("_qual").isNull() | (F.col("_qual") == F.col("qualifier")))
        & F.coalesce(F.col("_ts") == F.col("ts_ms"), F.col("_newest")))
    values = _puts(relevant.select(*CELL_COLUMNS)).select("seq", "value")
    return answers.join(values, "seq").select("request_id", *COORD, "ts_ms", "value")


def get_rows(mutations: DataFrame, row_keys: list[str], family: str | None = None,
             qualifier: str | None = None, ts_ms: int | None = None) -> DataFrame:
    """Point lookup of a few row keys, optionally one family, one column or one exact version."""
    spark = mutations.sparkSession
    requests = spark.createDataFrame(
        [(i, k, family, qualifier, ts_ms) for i, k in enumerate(row_keys)],
        "request_id bigint, row_key string, family string, qualifier string, ts_ms bigint")
    return get(mutations, requests).drop("request_id")


def to_wide(newest: DataFrame, family: str, qualifiers: tuple[str, ...]) -> DataFrame:
    """One row per row key, one column per qualifier of ``family`` (NULL if absent)."""
    fam = newest.filter(F.col("family") == family)
    return (fam.groupBy("row_key").pivot("qualifier", list(qualifiers))
            .agg(F.first("value")).select("row_key", *qualifiers))


def export_lines(cells: DataFrame) -> DataFrame:
    """One text line per cell: row_key TAB family, qualifier, escaped value, ts_ms joined by U+0001."""
    fields = [F.coalesce(F.col("family"), F.lit("")), F.coalesce(F.col("qualifier"), F.lit("")),
              F.coalesce(escape_bytes("value"), F.lit("")), F.col("ts_ms").cast("string")]
    return cells.select(F.concat(F.col("row_key"), F.lit("\t"), F.concat_ws(FIELD_JOIN, *fields)).alias("line"))


def next_seq(mutations: DataFrame) -> Column:
    """A scalar one above every existing seq."""
    return mutations.agg(F.coalesce(F.max("seq"), F.lit(-1)) + 1).scalar()


def puts_from_requests(requests: DataFrame, base_seq: Column, default_ts: int) -> DataFrame:
    """A put per request naming a column; value = request_id in decimal; seq follows request_id."""
    named = requests.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    first_id = requests.agg(F.min("request_id")).scalar()
    return named.select(
        (base_seq + F.col("request_id") - first_id).alias("seq"), *COORD,
        F.coalesce(F.col("ts_ms"), F.lit(default_ts)).alias("ts_ms"),
        F.lit("put").alias("op"), F.encode(F.col("request_id").cast("string"), "UTF-8").alias("value"))


def column_deletes_from_requests(requests: DataFrame, base_seq: Column, default_ts: int) -> DataFrame:
    """delete_version at the request time if given, else delete_column at ``default_ts``."""
    named = requests.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    first_id = requests.agg(F.min("request_id")).scalar()
    return named.select(
        (base_seq + F.col("request_id") - first_id).alias("seq"), *COORD,
        F.coalesce(F.col("ts_ms"), F.lit(default_ts)).alias("ts_ms"),
        F.when(F.col("ts_ms").isNotNull(), "delete_version").otherwise("delete_column").alias("op"),
        F.lit(None).cast("binary").alias("value"))


def row_deletes_from_requests(requests: DataFrame, base_seq: Column, ts_ms: int) -> DataFrame:
    """One delete_row at ``ts_ms`` per distinct row key of requests without a family."""
    rows = requests.filter(F.col("family").isNull()).groupBy("row_key").agg(F.min("request_id").alias("_id"))
    first_id = requests.agg(F.min("request_id")).scalar()
    return rows.select(
        (base_seq + F.col("_id") - first_id).alias("seq"), "row_key",
        F.lit(None).cast("string").alias("family"), F.lit(None).cast("string").alias("qualifier"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"), F.lit("delete_row").alias("op"),
        F.lit(None).cast("binary").alias("value"))


def sync_delta(mutations: DataFrame, synced: int | None) -> DataFrame:
    """What a replica must change that has applied all mutations with ``seq`` up to ``synced`` (None: none yet).

    One row per coordinate whose newest visible value differs from the replica's:
    ``change`` is 'set' with the new ts_ms and value, or 'remove' with NULLs. Only rows
    of the table that later mutations touch are resolved, and values are read only for
    coordinates whose winning mutation changed.
    """
    old = F.col("seq") <= synced if synced is not None else F.lit(False)
    relevant = _null_safe(mutations.select(*CELL_COLUMNS), mutations.filter(~old).select("row_key").distinct(), ("row_key",), "left_semi")
    before = newest_keys(relevant.filter(old)).select(*COORD, F.col("seq").alias("_before"), F.lit(None).cast("bigint").alias("_after"))
    after = newest_keys(relevant).select(*COORD, F.lit(None).cast("bigint").alias("_before"), F.col("seq").alias("_after"))
    winners = before.union(after).groupBy(*COORD).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    changed = winners.filter(~F.col("_before").eqNullSafe(F.col("_after")))
    shown = _puts(relevant).select("seq", F.struct("ts_ms", "value").alias("_cell"))
    states = (changed.join(shown.withColumnsRenamed({"seq": "_before", "_cell": "_old"}), "_before", "left")
              .join(shown.withColumnsRenamed({"seq": "_after", "_cell": "_new"}), "_after", "left"))
    return (states.filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*COORD, F.when(F.col("_new").isNull(), "remove").otherwise("set").alias("change"), "_new.ts_ms", "_new.value"))
