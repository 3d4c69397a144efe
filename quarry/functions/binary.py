"""Byte escaping for text exports of binary cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_bytes(c: Column | str) -> Column:
    """Printable ASCII (0x20-0x7E) except backslash stays; every other byte becomes \\xHH.

    Works on the upper-case hex form of the bytes, two digits per byte, so the
    whole expression stays inside the JVM. An empty value gives ''.
    """
    c = F.col(c) if isinstance(c, str) else c
    pairs = F.regexp_extract_all(F.hex(c), F.lit("[0-9A-F]{2}"), 0)

    def one(h: Column) -> Column:
        code = F.conv(h, 16, 10).cast("int")
        printable = (code >= 0x20) & (code <= 0x7E) & (code != 0x5C)
        return F.when(printable, F.chr(code)).otherwise(F.concat(F.lit("\\x"), h))

    return F.array_join(F.transform(pairs, one), "")
