"""Token counts of whole texts, however long, under a piece tokenizer.

A long text is encoded in overlapping chunks with the places of their tokens. Two
neighbours are spliced where both begin a token and no piece of the vocabulary
holds the two characters around that place: no merge can cross it, so the tokens
on either side are those of the whole text. If an overlap has no such place, it
is widened, up to the rest of the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 50_000
OVERLAP = 200


class PieceCounter:
    """Counts tokens as the tokenizer's library gives them for the whole text."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def count(self, texts: list[str | None]) -> list[int]:
        short = [text or "" if len(text or "") <= self.chunk else "" for text in texts]
        counts = map(len, self.model.encode(short, num_threads=1))
        return [n if len(text or "") <= self.chunk else self.count_long(text) for n, text in zip(counts, texts)]

    def _token_starts(self, text: str, start: int, end: int) -> list[int]:
        return [start + begin for begin, _ in self.model.encode_as_offset_mapping(text[start:end])["offsets"]]

    def _splice(self, text: str, left: list[int], right: list[int], start: int, end: int) -> int | None:
        """The first place after ``start`` and before ``end`` at which the encodings can be joined."""
        begins = set(left)
        for place in right[bisect_left(right, start + 1) :]:
            if place >= end:
                return None
            if place in begins and text[place - 1 : place + 1].replace(" ", "▁") not in self.joined:
                return place
        return None

    def count_long(self, text: str) -> int:
        total, since, start = 0, 0, 0
        left = self._token_starts(text, 0, self.chunk + self.overlap)
        while (following := max(start + self.chunk, since)) + self.overlap < len(text):
            overlap = self.overlap
            right = self._token_starts(text, following, following + self.chunk + 2 * overlap)
            while (place := self._splice(text, left, right, following, following + overlap)) is None:
                overlap *= 2
                left = self._token_starts(text, start, following + overlap)
                if following + overlap >= len(text):
                    return total + len(left) - bisect_left(left, since)
                right = self._token_starts(text, following, following + self.chunk + 2 * overlap)
            total += bisect_left(left, place) - bisect_left(left, since)
            left, since, start = right, place, following
        return total + len(left) - bisect_left(left, since)


@lru_cache(maxsize=1)
def counter(path: str) -> PieceCounter:
    """The counter that a Python worker keeps between tasks."""
    return PieceCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``doc_id, text``; a null text is empty.

    ``tokenizer`` is a model file that every executor can open.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                counts = counter(tokenizer).count(some["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
