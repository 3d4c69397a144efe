"""Exports that replace earlier ones, with small made-up documents."""

import os

import pytest

from quarry.sources import exports

LINES = "doc_id bigint, line_no int, value string"


def _files(folder):
    return {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if not name.startswith(".")}


def test_documents_replace_an_earlier_export(spark, scratch):
    target = f"file:{scratch}/export"
    rows = [(1, 2, " b \r"), (1, 1, "a"), (2, 1, ""), (2, 2, "é\nf"), (30, 1, "gone next time")]
    assert exports.write_documents(spark.createDataFrame(rows, LINES), target) == 3
    kept = {"doc-1.txt": b"a\n \x62 \r\n", "doc-2.txt": "\né\nf\n".encode()}
    assert _files(f"{scratch}/export") == kept | {"doc-30.txt": b"gone next time\n"}
    for _ in range(2):
        exports.write_documents(spark.createDataFrame(rows[:4], LINES).repartition(3), target)
        assert _files(f"{scratch}/export") == kept
    assert {r.file_name: r.size for r in exports.file_digests(spark, target).collect()} == {k: len(v) for k, v in kept.items()}


def test_failed_export_leaves_the_earlier_one(spark, scratch):
    target = f"{scratch}/export"
    exports.write_documents(spark.createDataFrame([(1, 1, "a")], LINES), target)

    def fail(folder):
        os.makedirs(folder)
        open(f"{folder}/half", "w").close()
        raise ValueError("no more space")

    with pytest.raises(ValueError):
        exports.replace_folder(spark, target, fail)
    assert os.listdir(scratch) == ["export"] and _files(target) == {"doc-1.txt": b"a\n"}
