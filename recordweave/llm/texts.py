"""Words of whole texts as UTF-8 bytes, and Arrow batches as bounded pieces or groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in _LOWER)


def blank_separated_words(text: bytes | None) -> list[bytes]:
    """Words between blanks, tabs and line ends, with A-Z in lower case; none for null."""
    return text.translate(_LOWER).split() if text else []


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def row_key(docs: DataFrame) -> Column:
    """A number that tells rows with another ``doc_id`` or ``text`` apart, also where ids are null or repeated."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def id_text_pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """Ids and UTF-8 texts of batches with ``id, text`` columns, a few hundred rows at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            piece = batch.slice(i, rows)
            yield piece.column(0), piece.column(1).cast(pa.binary()).to_pylist()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as a table, from batches sorted by integer keys; only one group is held back."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[key].to_numpy() for key in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        if held and any(held[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
