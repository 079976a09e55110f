"""Finding benchmark passages in documents by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A document that holds
a window holds the window's rarest word, so that word alone is looked up: words
are ranked by how often the documents use them. Where one occurs, its place in
the window fixes where the window would start; places before the start or past
the end of the document are passed over, and the rest are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.texts import alphanumeric_words, id_text_pieces

WINDOW = 13
PASS_BYTES = 16 << 20
SLICE = 100_000
MARKS = "doc_id bigint, digest binary, n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word, -1 for words that the benchmark does not use."""
    return np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))


def _places(start: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """The place of the first, second, ... word of windows; short windows repeat their last one."""
    for k in range(WINDOW):
        yield start + np.minimum(k, length - 1)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of each range, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class PassageIndex:
    """The windows of benchmark items in flat arrays, some 30 bytes for each word of the items."""

    def __init__(self, items: list[tuple[str | None, bytes | None]]):
        self.numbers, texts = {}, []
        for _, text in items:
            words = alphanumeric_words(text)
            texts.append(np.fromiter((self.numbers.setdefault(word, len(self.numbers)) for word in words), np.int32, len(words)))
        self.ids = [item_id for item_id, _ in items]
        self.words = np.concatenate([*texts, np.zeros(0, np.int32)])
        sizes = np.array([len(text) for text in texts], np.int64)
        windows = np.where(sizes > 0, np.maximum(1, sizes - WINDOW + 1), 0)
        start = _ranges(np.cumsum(sizes) - sizes, windows).astype(np.int32)
        length = np.repeat(np.minimum(sizes, WINDOW), windows).astype(np.int8)
        item = np.repeat(np.arange(len(items), dtype=np.int32), windows)
        for self.seed in count(1):
            marks = self._marks(self.words, start, length)
            order = np.argsort(marks, kind="stable")
            self.marks, first, which = np.unique(marks[order], return_index=True, return_inverse=True)
            self.start, self.length = start[order][first], length[order][first]
            # Windows of one mark must be the same words; another seed parts those that are not.
            if self._same(self.words, start[order], length[order], which).all():
                break
        self.items, self.items_from = item[order], np.append(first, len(order)).astype(np.int32)

    def _marks(self, words: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        mark = length.astype(np.uint64) + np.uint64(self.seed << 8)
        for place in _places(start, length):
            mark = (mark ^ words[place].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mark ^= mark >> np.uint64(32)
        return mark

    def _same(self, words: np.ndarray, start: np.ndarray, length: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` on are those of the given window."""
        same = length == self.length[window]
        for place, own in zip(_places(start, length), _places(self.start[window], np.minimum(length, self.length[window]))):
            same &= words[place] == self.words[own]
        return same

    def rank(self, uses: np.ndarray) -> None:
        """Keep for each word the places and lengths of the windows in which it is the rarest."""
        rank = np.empty(len(uses), np.int32)
        rank[np.argsort(uses, kind="stable")] = np.arange(len(uses))
        least, before = np.full(len(self.start), len(uses), np.int32), np.zeros(len(self.start), np.int64)
        for k, place in enumerate(_places(self.start, self.length)):
            rarer = rank[self.words[place]] < least
            least[rarer], before[rarer] = rank[self.words[place[rarer]]], k
        rarest = self.words[self.start + before].astype(np.int64)
        keys = np.unique((rarest << 8) | (before << 4) | self.length)
        self.before, self.long = (keys >> 4 & 15).astype(np.int8), (keys & 15).astype(np.int8)
        self.places_from = np.searchsorted(keys >> 8, np.arange(len(uses) + 1)).astype(np.int32)

    def search(self, words: list[bytes]) -> tuple[list[dict], list[str]]:
        """The merged spans of words inside windows, and the ids of the items that have these windows."""
        text = _numbered(words, self.numbers)
        known, found = np.flatnonzero(text >= 0), []
        for k in range(0, len(known), SLICE):
            at = known[k : k + SLICE]
            size = self.places_from[text[at] + 1] - self.places_from[text[at]]
            which = _ranges(self.places_from[text[at]], size)
            start, length = np.repeat(at, size) - self.before[which], self.long[which]
            inside = (start >= 0) & (start + length <= len(text))
            start, length = start[inside], length[inside]
            if not len(start):
                continue
            marks = self._marks(text, start, length)
            window = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
            hit = np.flatnonzero(self.marks[window] == marks)
            if not len(hit):
                continue
            hit = hit[self._same(text, start[hit], length[hit], window[hit])]
            found.append(np.stack([start[hit], start[hit] + length[hit], window[hit]]))
        start, last, window = np.concatenate(found, axis=1).astype(np.int64) if found else np.zeros((3, 0), np.int64)
        if not len(start):
            return [], []
        order = np.argsort(start, kind="stable")
        start, last = start[order], np.maximum.accumulate(last[order])
        new = np.flatnonzero(np.append(True, start[1:] > last[:-1]))
        ends = last[np.append(new[1:], len(last)) - 1]
        window = np.unique(window)
        items = np.unique(self.items[_ranges(self.items_from[window], self.items_from[window + 1] - self.items_from[window])])
        spans = [{"first": first, "last": end} for first, end in zip(start[new].tolist(), ends.tolist())]
        return spans, list({self.ids[item] for item in items} - {None})


def word_uses(docs: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """How often all documents use each of the numbered words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(numbers) + 1, np.int64)
        for _, texts in id_text_pieces(batches):
            for text in texts:
                np.add.at(uses, _numbered(alphanumeric_words(text), numbers), 1)
        used = np.flatnonzero(uses[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(uses[used])], names=["word", "uses"])

    counted = docs.select("doc_id", "text").mapInArrow(tally, "word bigint, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros(len(numbers), np.int64)
    uses[counted["word"].to_numpy(np.int64)] = counted["uses"]
    return uses


def _marks(docs: DataFrame, index: PassageIndex) -> DataFrame:
    """Per row a digest of its text, its words, the merged spans of words inside windows, and the items found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for ids, texts in id_text_pieces(batches):
            words = [alphanumeric_words(text) for text in texts]
            marks = [index.search(found) for found in words]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([xxhash.xxh3_128_digest(text or b"") for text in texts], pa.binary()),
                    pa.array(map(len, words), pa.int64()),
                    pa.array([m[0] for m in marks], span),
                    pa.array([m[1] for m in marks], pa.list_(pa.string())),
                ],
                names=["doc_id", "digest", "n_words", "spans", "items"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MARKS)


def benchmark_marks(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every row of ``doc_id, text``.

    ``spans`` are the word ranges (first, one past the last) that lie inside
    occurrences of windows of ``benchmark`` (``item_id, text``); ``items`` are the
    ids of the items found. Texts without words, null ones included, hold nothing
    and match nothing. An item without id marks words but is not listed.

    The benchmark is searched for in passes of about ``pass_bytes`` of its text, so
    the part that every executor holds is bounded whatever its size. What the passes
    find is put together by id and text, and rows that repeat both are given as often
    as they stand in ``docs``.
    """
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.hash("item_id", "text"), F.lit(passes)) == k)
        index = PassageIndex([(row.id, row.text and bytes(row.text)) for row in part.select(F.col("item_id").cast("string").alias("id"), "text").collect()])
        index.rank(word_uses(docs, index.numbers) if index.numbers else np.zeros(0, np.int64))
        found.append(_marks(docs, index))
    if passes == 1:
        return found[0].drop("digest")
    joined = reduce(DataFrame.unionAll, found).groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count("*") / passes).cast("int").alias("copies"),
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "spans", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document its words, those inside benchmark windows, and a digest of the items found.

    A document is contaminated if a twentieth of its words or more lie in windows.
    """
    reached = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["upto"], span["last"]).alias("upto"),
            (seen["words"] + F.greatest(F.lit(0).cast("long"), span["last"] - F.greatest(seen["upto"], span["first"]))).alias("words"),
        ),
    )
    marked = benchmark_marks(docs, benchmark, pass_bytes).withColumn("n_hit", reached["words"])
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
