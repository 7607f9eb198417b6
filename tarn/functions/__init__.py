"""Column expressions shared by the operators; all run inside the JVM."""

from tarn.functions.numbers import decimal_number, strict_long, whole_number
from tarn.functions.hashing import hash_fraction, portable_hash32, name_id
from tarn.functions.urls import decode_href, link_target

__all__ = [
    "decimal_number",
    "strict_long",
    "whole_number",
    "hash_fraction",
    "portable_hash32",
    "name_id",
    "decode_href",
    "link_target",
]
