"""Column rules against plain-Python statements of the same rules, on many random strings."""

import random
import re

from quarry.functions.binary import escape_bytes
from quarry.functions.values import strict_int, time_parts

ALPHABET = [" ", " ", "\t", "\n", "\r", "\f", "\x0b", "　", "a", "b", "s", "S", "é", "İ", "_", "1", "-", "+", ",", "😀"]


def _strings(seed, n=3000, max_len=12):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def _java_split_space(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_strict_int_and_time_parts_match_plain_rules(spark):
    rng = random.Random(2)
    digits = ["0", "1", "2", "9", "-", "+", " ", "x", "2147483647", "2147483648", "99999999999"]
    values = ["".join(rng.choice(digits) for _ in range(rng.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r for r in df.select("i", strict_int("v").alias("p"), *time_parts("v")).collect()}

    def plain_int(s):
        if re.fullmatch(r"-?[0-9]+", s) and -2 ** 31 <= int(s) < 2 ** 31:
            return int(s)
        return None

    def piece(s, start, length):
        p = s[start - 1:start - 1 + length]
        return int(p) if re.fullmatch(r"[0-9]{%d}" % length, p) else None

    for i, v in enumerate(values):
        r = got[i]
        assert r.p == plain_int(v), v
        assert (r.year, r.month, r.day, r.hour) == (piece(v, 1, 4), piece(v, 5, 2), piece(v, 7, 2), piece(v, 9, 2)), v


def test_escape_matches_plain_rule(spark):
    rng = random.Random(3)
    values = [bytes(rng.randrange(256) for _ in range(rng.randint(0, 10))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    got = {r.i: r.e for r in df.select("i", escape_bytes("v").alias("e")).collect()}

    def plain(b):
        return "".join(chr(x) if 0x20 <= x <= 0x7E and x != 0x5C else "\\x%02X" % x for x in b)

    for i, v in enumerate(values):
        assert got[i] == plain(v), v
