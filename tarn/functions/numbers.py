"""Strict text-to-number parsing.

Spark's casts trim white space and accept forms such as ``2.0`` for an
integer; the inputs here need stricter rules, so each parse first checks the
text against a pattern and then casts with ``try_cast`` (null on overflow).
The patterns end in ``\\z``, as ``$`` would let a closing line terminator pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: optional leading minus, digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Non-negative number whose fraction, if written, is all zeros.
WHOLE_PATTERN = r"^\+?[0-9]+(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """``bigint`` for text that is exactly a base-10 integer, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """``double`` for text that is a finite decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def whole_number(c: Column | str, limit: float = 2.0**53) -> Column:
    """``bigint`` for a non-negative whole number below ``limit`` (``12`` or ``12.0``), else null."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(WHOLE_PATTERN) & (d < F.lit(limit)), d.cast("bigint"))
