"""Folders of files that replace an earlier export, and one named text file per document.

An export is written to a folder beside its target first. When it is complete, an
earlier export steps aside under a name that says so, and the new folder takes its
place: the target never holds a partly written file or one of an earlier run. What
stepped aside is left for its owner to remove.

Tasks write named files through the file system that the path names, with a name of
their own until a file is complete; a task that runs twice writes the same files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs as storage
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20  # bytes of a file read at once


def _open_storage(path: str) -> tuple[storage.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in path:
        path = re.sub(r"\Afile:", "", path)  # Hadoop writes local URIs as file:/folder
    return storage.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", path))


def replace_folder(spark: SparkSession, target: str, write: Callable[[str], None]) -> str | None:
    """Let ``write`` fill a new folder, then put it in the place of ``target``.

    Returns where an earlier ``target`` was moved, if there was one. If writing
    fails, the new folder is removed and ``target`` stays as it was.
    """
    jvm = spark.sparkContext._jvm
    name, run = target.rstrip("/"), uuid.uuid4().hex
    new, there = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{name}.new-{run}", name))
    files = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        write(f"{name}.new-{run}")
    except BaseException:
        files.delete(new, True)
        raise
    earlier = None
    if files.exists(there):
        earlier = f"{name}.replaced-{run}"
        files.rename(there, jvm.org.apache.hadoop.fs.Path(earlier))
    if not files.rename(new, there):
        raise OSError(f"{name}.new-{run} could not be moved to {name}")
    return earlier


def _write_files(folder: str) -> Callable:
    def write(batches):
        files, root = _open_storage(folder)
        files.create_dir(root)
        parts = f"{root}/.parts-{uuid.uuid4().hex}"
        files.create_dir(parts)
        current = stream = None
        written = 0

        def finish():
            if stream is not None:
                stream.close()
                files.move(f"{parts}/{current}", f"{root}/{current}")

        for batch in batches:
            names, lines = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            at = 0
            while at < len(names):
                upto = at
                while upto < len(names) and names[upto] == names[at]:
                    upto += 1
                if names[at] != current:
                    finish()
                    current, written = names[at], written + 1
                    stream = files.open_output_stream(f"{parts}/{current}")
                stream.write("".join([(line or "") + "\n" for line in lines[at:upto]]).encode())
                at = upto
        finish()
        files.delete_dir(parts)
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], ["n"])
    return write


def write_documents(lines: DataFrame, target: str, document: str = "doc_id", order: str = "line_no", value: str = "value") -> int:
    """One UTF-8 file ``doc-<id>.txt`` per document in ``target``, its lines in order, each followed by LF.

    Replaces an earlier export. Lines are streamed, so a document may be longer than
    memory; each is written by one task. Returns the number of files.
    """
    named = lines.select(F.concat(F.lit("doc-"), F.col(document).cast("string"), F.lit(".txt")).alias("name"), order, value)
    sorted_ = named.repartition("name").sortWithinPartitions("name", order).select("name", value)
    counts = []

    def write(folder: str) -> None:
        files, root = _open_storage(folder)
        files.create_dir(root)
        counts.append(sorted_.mapInArrow(_write_files(folder), "n bigint").agg(F.sum("n")).first()[0] or 0)

    replace_folder(lines.sparkSession, target, write)
    return counts[0]


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder``: file_name, size in bytes and sha256 of their bytes, read in chunks."""

    def digest(batches):
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                files, inner = _open_storage(path)
                total = hashlib.sha256()
                with files.open_input_stream(inner) as stream:
                    while chunk := stream.read(CHUNK):
                        total.update(chunk)
                found.append(total.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.rsplit("/", 1)[1] for p in batch.column(0).to_pylist()]), batch.column(1), pa.array(found, pa.string())],
                ["file_name", "size", "sha256"])

    listed = spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("size"))
    return listed.mapInArrow(digest, "file_name string, size bigint, sha256 string")
