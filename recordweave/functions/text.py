"""Text helpers: UTF-8 decoding with repair, line splitting of landed file bodies,
ledger field parsing and the text rendering of records and receipts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; each invalid byte sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """UTF-8 bytes of a string; null stays null, "" gives empty bytes."""
    return F.encode(_col(c), "UTF-8")


def body_lines(body: Column | str) -> Column:
    """Lines of a file body as an array.

    The body is split at line feeds and one trailing carriage return is removed
    from each piece. The empty piece after a final line feed is not a line; any
    other empty piece is an (empty) line. An empty body has no lines.
    """
    pieces = F.split(_col(body), "\n", -1)
    trimmed = F.when(
        F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    return F.transform(
        trimmed,
        lambda line: F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line),
    )


def parse_id(c: Column | str) -> Column:
    """A ledger id: all ASCII digits and fitting a bigint, else null (the line is bad)."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """A decimal number such as ``-12.50`` as a double, anything else null."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), s.try_cast("double"))


def parse_active(c: Column | str) -> Column:
    """``true`` or ``false`` in any letter case; every other spelling is null."""
    s = F.lower(_col(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def _or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_line(partition: Column | str, key: Column | str, offset: Column | str, value: Column | str) -> Column:
    """``partition:<p>\\t key:<k>\\t offset<o>\\t value<v>``; null prints as ``null``.

    A tab and a space separate the fields; there is no colon after ``offset`` or
    ``value``.
    """
    return F.concat(
        F.lit("partition:"),
        _or_null(_col(partition)),
        F.lit("\t key:"),
        _or_null(_col(key)),
        F.lit("\t offset"),
        _or_null(_col(offset)),
        F.lit("\t value"),
        _or_null(_col(value)),
    )


def receipt_line(topic: Column | str, offset: Column | str, partition: Column | str) -> Column:
    """``<topic>:<offset>:<partition>``, null when any part is missing."""
    return F.when(
        _col(topic).isNotNull() & _col(offset).isNotNull() & _col(partition).isNotNull(),
        F.concat(_col(topic), F.lit(":"), _col(offset).cast("string"), F.lit(":"), _col(partition).cast("string")),
    )
