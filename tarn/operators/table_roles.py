"""Tables of any layout, described by a list of column roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import decimal_number, strict_long
from tarn.operators.observations import split_part

ROLES = ("id", "skip", "numeric", "categorical", "label")


def read_roles(spark: SparkSession, path: str) -> dict[str, str]:
    """The role of each column from ``column,role`` lines; exactly one column is the id and one the label."""
    pairs = [row["value"].rpartition(",") for row in spark.read.text(path).collect() if row["value"].strip()]
    return checked_roles({column.strip(): role.strip() for column, _, role in pairs})


def checked_roles(roles: dict[str, str]) -> dict[str, str]:
    unknown = sorted(set(roles.values()) - set(ROLES))
    if unknown:
        raise ValueError(f"unknown column roles {unknown}; known are {ROLES}")
    if sorted(r for r in roles.values() if r in ("id", "label")) != ["id", "label"]:
        raise ValueError("exactly one column must be the id and one the label")
    return roles


def _text(column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def columns_with(roles: dict[str, str], role: str) -> list[str]:
    """Columns of one role by name, so that their order in the table has no effect."""
    return sorted(c for c, r in roles.items() if r == role)


def labelled_table(rows: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Rows whose label column holds a whole number, with what a trainer needs beside the unchanged columns.

    ``label`` is 1 for a number above 0, else 0; ``part`` is train or test by the id, so that rows of one id stay
    together; ``inputs`` holds the numeric columns as doubles (0 where there is no number) and the categories as text.
    """
    (id_column,), (label,) = columns_with(roles, "id"), columns_with(roles, "label")
    value = strict_long(_text(label))
    inputs = [F.coalesce(decimal_number(_text(c)), F.lit(0.0)).alias(f"n{k}") for k, c in enumerate(columns_with(roles, "numeric"))]
    inputs += [_text(c).alias(f"c{k}") for k, c in enumerate(columns_with(roles, "categorical"))]
    part = split_part(key=_text(id_column))
    return rows.where(value.isNotNull()).select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.when(value > 0, 1.0).otherwise(0.0).alias("label"),
        part.alias("part"),
        F.struct(*inputs).alias("inputs"),
    )
