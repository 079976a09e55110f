"""Column expressions shared by the operators; all evaluate inside the JVM."""
from recordweave.functions.text import (
    body_lines,
    parse_active,
    parse_amount,
    parse_id,
    record_line,
    receipt_line,
    utf8_bytes,
    utf8_text,
)
from recordweave.functions.binary import (
    be_int32,
    decode_length_prefixed_pair,
    length_prefixed,
    read_be_int32,
)

__all__ = [
    "body_lines",
    "parse_active",
    "parse_amount",
    "parse_id",
    "record_line",
    "receipt_line",
    "utf8_bytes",
    "utf8_text",
    "be_int32",
    "decode_length_prefixed_pair",
    "length_prefixed",
    "read_be_int32",
]
