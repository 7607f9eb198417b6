"""Readers and writers: Parquet tables, text dumps, positional CSV, matrix text, LIBSVM."""
