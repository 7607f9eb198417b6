"""Hashes that give the same answer in every engine and every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash32(text: Column) -> Column:
    """Integer value of the first 8 hex digits of the MD5 of the UTF-8 text, in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_fraction(seed: int, key: Column | str) -> Column:
    """``portable_hash32(seed + ':' + key)``: the draw used by samples, splits and folds."""
    key = F.col(key) if isinstance(key, str) else key
    return portable_hash32(F.concat(F.lit(f"{seed}:"), key))


def name_id(name: Column | str) -> Column:
    """A 64-bit id that depends on the name alone (xxHash64, seed 42)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.xxhash64(name)
