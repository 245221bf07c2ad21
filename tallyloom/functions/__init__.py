"""Column expressions shared by the operators; all are Spark built-ins."""

from tallyloom.functions.splitting import split_like_java, strip_leading_bom
from tallyloom.functions.codec import (
    double_to_bytes,
    bytes_to_double,
    utf8_text,
    shortest_decimal,
)

__all__ = [
    "split_like_java",
    "strip_leading_bom",
    "double_to_bytes",
    "bytes_to_double",
    "utf8_text",
    "shortest_decimal",
]
