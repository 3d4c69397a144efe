"""Reading the stored tables: one Parquet file or folder per table, explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    Parquet keeps column statistics, so filters written after this call reach
    the scan as pushed filters and unused columns are never read.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as an unbounded file stream with its declared schema.

    New Parquet files landing under the table path are picked up by later
    micro-batches; the source records which files it has consumed in the
    query's checkpoint, so a restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Forget the catalog entry of an external table, leaving its files in place.

    Refuses a managed table, whose files a drop would delete.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    else:
        raise RuntimeError(f"{name} is a {kind.lower()} table; not dropping it")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``, or an empty DataFrame when nothing was written there yet.

    A streaming sink that has seen no data leaves no folder behind.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def publish_table(df: DataFrame, location: str, table: str) -> DataFrame:
    """Write ``df`` to a new folder and switch the catalog table ``table`` to it as one unit.

    Until then the table stays as it was; its earlier folder is left in place.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table):
        quoted = location.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)
