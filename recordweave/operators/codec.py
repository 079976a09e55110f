"""A row format for text fields: per field a 1-byte null flag, a 4-byte big-endian
UTF-8 length and the bytes. Nulls and empty strings stay apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.functions.binary import be_int32, read_be_int32


class FlaggedLengthCodec:
    """Encode text columns into one binary payload and decode them back, as column expressions."""

    def encode(self, *fields: Column | str) -> Column:
        parts = []
        for f in fields:
            c = F.col(f) if isinstance(f, str) else f
            b = F.encode(F.coalesce(c, F.lit("")), "UTF-8")
            parts += [F.when(c.isNull(), F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00"))), be_int32(F.octet_length(b)), b]
        return F.concat(*parts)

    def decode(self, payload: Column | str, names: Sequence[str]) -> list[Column]:
        b = F.col(payload) if isinstance(payload, str) else payload
        pos = F.lit(1).cast("long")
        out = []
        for name in names:
            is_null = b.substr(pos.cast("int"), F.lit(1)) == F.unhex(F.lit("01"))
            n = read_be_int32(b, (pos + 1).cast("int"))
            text = b.substr((pos + 5).cast("int"), n.cast("int")).cast("string")
            out.append(F.when(is_null, F.lit(None).cast("string")).otherwise(text).alias(name))
            pos = pos + 5 + n
        return out


def apply_codec(df: DataFrame, codec: FlaggedLengthCodec, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Round trip ``fields`` through ``codec``: the decoded fields plus ``encoded_bytes``."""
    encoded = df.select(*keep, codec.encode(*fields).alias("_payload"))
    return encoded.select(
        *keep,
        *codec.decode("_payload", fields),
        F.octet_length("_payload").cast("int").alias("encoded_bytes"),
    )
