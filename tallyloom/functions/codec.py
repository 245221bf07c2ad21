"""Byte and text codecs for exchanging cells with byte-oriented stores.

Strings travel as UTF-8; doubles as 8-byte big-endian IEEE 754, bit-exact
(NaN, infinities, -0.0 and subnormals included).  Everything runs in the JVM:
the double's raw bits come from ``java.lang.Double`` through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 with one character for each byte, as ISO-8859-1 reads it.
_WELL_FORMED = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_bytes(value) -> Column:
    """8-byte big-endian IEEE 754 form of a double column; null stays null."""
    v = _col(value).cast("double")
    bits = F.call_function(
        "reflect", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), v
    ).cast("bigint")
    return F.when(v.isNull(), F.lit(None).cast("binary")).otherwise(
        F.unhex(F.lpad(F.hex(bits), 16, "0"))
    )


def bytes_to_double(raw) -> Column:
    """Double read from exactly 8 big-endian bytes; null for any other length."""
    b = _col(raw)
    bits = F.conv(F.hex(b), 16, -10).cast("bigint")
    text = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits)
    return F.when(F.octet_length(b) == 8, text.cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def utf8_text(raw) -> Column:
    """Decode UTF-8 bytes; every byte outside a valid sequence becomes U+FFFD."""
    text = _col(raw).cast("string")
    # Characters, and single bytes that belong to none.
    pieces = F.regexp_extract_all(F.decode(_col(raw), "ISO-8859-1"), F.lit(f"(?s){_WELL_FORMED}|."), F.lit(0))
    one_by_one = F.transform(
        pieces,
        lambda p: F.when((F.length(p) == 1) & (p > F.lit("\x7f")), F.lit("\ufffd")).otherwise(
            F.encode(p, "ISO-8859-1").cast("string")
        ),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(F.array_join(one_by_one, ""))


def shortest_decimal(value) -> Column:
    """Plain decimal text of a double that reads back to the same double and
    has at least one fractional digit (``3.5``, ``1.0``); null becomes ``null``.

    Spark prints doubles outside [1e-3, 1e7) in scientific form (``1.0E7``);
    those are rewritten as plain decimals from the same digits.  Some Java
    versions print more digits than needed (2e23 as ``1.9999999999999998E23``);
    texts of 17 digits are replaced by the first shorter one that reads back.
    """
    v = _col(value).cast("double")
    s = v.cast("string")
    shorter = [F.replace(F.upper(F.format_string(f"%.{n}e", v)), F.lit("+"), F.lit("")) for n in range(1, 16)]
    long = F.length(F.regexp_replace(F.regexp_replace(s, r"E.*$", ""), r"[^0-9]", "")) >= 17
    s = F.when(long & s.contains("E"), F.coalesce(*(F.when(t.cast("double") == v, t) for t in shorter), s)).otherwise(s)
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(
        F.regexp_extract(s, _SCI, 2),
        F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""),
    )
    point = F.regexp_extract(s, _SCI, 4).cast("int") + F.lit(1)
    n = F.length(digits)
    one = F.lit(1)
    plain = (
        F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(
            F.concat(sign, digits.substr(one, point), F.lit("."), digits.substr(point + one, n))
        )
    )
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(F.regexp_extract(s, _SCI, 0) == "", s)
        .otherwise(plain)
    )
