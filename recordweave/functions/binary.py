"""Length-prefixed binary layout of log entries.

A log entry is written as a 4-byte big-endian byte length followed by the UTF-8
bytes of its id, then the same for its message. Null fields are written as
empty, so null and "" encode alike. Decoding checks every way the bytes can be
malformed and reports the first failing check instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648

# Error codes of the decoder, in the order the checks are applied.
DECODE_ERRORS = ("null_value", "too_short", "bad_length", "trailing_bytes", "invalid_utf8")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def be_int32(n: Column) -> Column:
    """A non-negative int as 4 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 8, "0"))


def length_prefixed(*fields: Column | str) -> Column:
    """Concatenation of (4-byte big-endian UTF-8 length, UTF-8 bytes) for each field; null as empty."""
    parts = []
    for f in fields:
        b = F.encode(F.coalesce(_col(f), F.lit("")), "UTF-8")
        parts += [be_int32(F.octet_length(b)), b]
    return F.concat(*parts)


def read_be_int32(b: Column, pos: Column | int) -> Column:
    """Signed big-endian int from the 4 bytes of ``b`` starting at 1-based ``pos``."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    u = F.conv(F.hex(b.substr(p, F.lit(4))), 16, 10).cast("long")
    return F.when(u >= _TWO_31, u - _TWO_32).otherwise(u)


def decode_length_prefixed_pair(value: Column | str) -> Column:
    """Decode a two-field length-prefixed value into ``struct(first, second, error)``.

    ``error`` is null for a well-formed value, else the first failing check of
    :data:`DECODE_ERRORS`; malformed values give null fields. Zero lengths give
    empty strings.
    """
    v = _col(value)
    total = F.octet_length(v).cast("long")
    n1 = read_be_int32(v, 1)
    # Clamp positions into the value so that no cast can overflow, whatever the bytes say.
    n1c = F.least(F.greatest(n1, F.lit(0)), total)
    n2 = read_be_int32(v, (n1c + 5).cast("int"))
    n2c = F.least(F.greatest(n2, F.lit(0)), total)
    first_ok = (n1 >= 0) & (n1 + 8 <= total)
    second_ok = (n2 >= 0) & (n1 + n2 + 8 <= total)
    first_b = v.substr(F.lit(5), n1c.cast("int"))
    second_b = v.substr((n1c + 9).cast("int"), n2c.cast("int"))
    first_s = first_b.cast("string")
    second_s = second_b.cast("string")
    error = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(total < 8, F.lit("too_short"))
        .when(~first_ok, F.lit("bad_length"))
        .when(~second_ok, F.lit("bad_length"))
        .when(n1 + n2 + 8 < total, F.lit("trailing_bytes"))
        .when(~(F.is_valid_utf8(first_s) & F.is_valid_utf8(second_s)), F.lit("invalid_utf8"))
    )
    ok = error.isNull()
    return F.struct(
        F.when(ok, first_s).alias("first"),
        F.when(ok, second_s).alias("second"),
        error.alias("error"),
    )
