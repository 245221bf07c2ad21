"""Splitting text the way ``java.lang.String.split(sep)`` does, with built-ins.

Rules kept exactly: leading and inner empty fields stay, trailing empty fields
are dropped, an empty string gives one empty field and a string made only of
separators gives none.  Spark's own ``split`` keeps trailing empty fields, so
the trailing separators are trimmed first with ``rtrim`` (which, unlike a
``sep+$`` regex, never matches before a final line terminator).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_bom(line) -> Column:
    """Drop one U+FEFF at the very start of a line."""
    c = _col(line)
    return F.when(c.startswith(BOM), F.substring(c, 2, 2147483647)).otherwise(c)


def split_like_java(text, sep: str, limit: int = -1) -> Column:
    """Array of fields of ``text`` split on the one-character ``sep``.

    ``limit`` > 0 caps the array length (the last element keeps the rest of
    the text); the field count is exact whenever it is below the cap.
    """
    c = _col(text)
    trimmed = F.rtrim(c, F.lit(sep))
    pattern = re.escape(sep) if sep not in ("\t", " ") else sep
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, limit))
    )


def nth_field(text, sep: str, n: int) -> Column:
    """Field ``n`` (1-based) of ``text`` split on ``sep``, without building an
    array.  Only meaningful when the text has at least ``n`` fields; trailing
    separators after field ``n`` do not change it."""
    c = _col(text)
    head = F.substring_index(c, sep, n)
    return head if n == 1 else F.substring_index(head, sep, -1)
