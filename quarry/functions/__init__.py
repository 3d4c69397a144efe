"""Column expressions shared by batch and streaming jobs. All are JVM built-ins."""
from quarry.functions.values import (
    is_present_key,
    strict_int,
    time_part,
    time_parts,
)
from quarry.functions.binary import escape_bytes

__all__ = [
    "is_present_key",
    "strict_int",
    "time_part",
    "time_parts",
    "escape_bytes",
]
