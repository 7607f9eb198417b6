"""Held-out folds and bounded training samples, both decided by ids alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that models never learn from; a null id does not."""
    text = F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    return F.crc32(text) % folds == fold


def training_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` of ``rows``, the same ones in every run: those whose ``doc_id`` has the lowest hashes."""
    return rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(size)
