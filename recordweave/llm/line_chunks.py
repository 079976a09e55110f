"""Removing passages that repeat across a corpus, by content-defined chunks of lines.

A passage is one line of 50 words or more, or several lines of 15 words together. From
each line the shortest passage that starts there and the shortest that ends there are
chunks. They overlap and depend on nothing outside them, so together they cover a
repeated passage from its first line to its last, wherever it stands. A hash that rolls over
the hashes of the lines tells the chunks apart. Those whose hash
occurs more than once are compared byte by byte; the first occurrence by document id
stays and the lines of the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.texts import id_text_pieces
from recordweave.session import job_dir, materialize

LONG_LINE = 50
LEAST_WORDS = 15

_ONE = np.ones(1, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def line_chunks(text: bytes | None) -> list[tuple[int, int]]:
    """First line and one past the last of each chunk of a text; none for null.

    A chunk is a line of ``LONG_LINE`` words or more, or has several lines and
    ``LEAST_WORDS`` words. It starts and ends with a line that has words.
    """
    lines = [(i, size) for i, line in enumerate(text.split(b"\n") if text else []) if (size := len(line.split()))]
    # ``start`` is the last line from which a chunk can reach the line at hand; ``words`` are those after it.
    chunks, start, words = [], -1, 0
    for end, (last, size) in enumerate(lines):
        before, words = start, words + size
        if size >= LONG_LINE:
            start, words = end, 0
        while start + 1 < end and words >= LEAST_WORDS:
            start += 1
            words -= lines[start][1]
        chunks += [(lines[k][0], last + 1) for k in range(max(0, min(before + 1, start)), start + 1)]
    return chunks


def chunk_hashes(lines: list[bytes], chunks: list[tuple[int, int]]) -> list[int]:
    """A rolling hash over the hashes of each chunk's lines, whatever comes before it in the text."""
    hashes = np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64)
    rise, fall = (np.cumprod(np.concatenate((_ONE, np.full(len(lines), x, np.uint64)))) for x in (_BASE, _INVERSE))
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * rise[:-1])))
    first, end = np.array(chunks, np.int64).reshape(-1, 2).T
    return ((before[end] - before[first]) * fall[first]).view(np.int64).tolist()


def _placed_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, line, end, hash`` of each chunk of the documents that have an id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_pieces(batches, rows=256):
            rows = []
            for doc_id, text in zip(ids.to_pylist(), texts):
                if text and doc_id is not None and (chunks := line_chunks(text)):
                    rows += [(doc_id, *chunk, key) for chunk, key in zip(chunks, chunk_hashes(text.split(b"\n"), chunks))]
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, kinds)], names=["doc_id", "line", "end", "hash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id bigint, line int, end int, hash bigint")


def _with_bytes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, line, end, hash, chunk`` of the given places alone, with the bytes that stand there."""
    wanted = places.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct("line", "end", "hash")).alias("chunks"))
    wanted = materialize(wanted, job_dir(docs.sparkSession, "wanted_chunks"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("end", pa.int32()), ("hash", pa.int64()), ("chunk", pa.binary())])
        for batch in batches:
            for k in range(0, len(batch), 64):
                rows = []
                for doc_id, text, chunks in zip(*(column.to_pylist() for column in batch.slice(k, 64).columns)):
                    lines = text.encode().split(b"\n")
                    rows += [{"doc_id": doc_id, **chunk, "chunk": b"\n".join(lines[chunk["line"] : chunk["end"]])} for chunk in _standing(lines, chunks)]
                yield pa.RecordBatch.from_pylist(rows, kinds)

    rows = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(wanted, F.col("doc_id") == F.col("of"))
    return rows.select("doc_id", "text", "chunks").mapInArrow(fetch, "doc_id bigint, line int, end int, hash bigint, chunk binary")


def _standing(lines: list[bytes], chunks: list[dict]) -> list[dict]:
    """Those of ``chunks`` that the text holds; under a repeated id they may be another text's."""
    inside = [chunk for chunk in chunks if chunk["end"] <= len(lines)]
    return [chunk for chunk, key in zip(inside, chunk_hashes(lines, [(x["line"], x["end"]) for x in inside])) if key == chunk["hash"]]


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, line, end, hash, keep`` of every chunk that repeats the bytes of an earlier one.

    Lines before ``keep`` belong to the first occurrence, where that overlaps the chunk.
    Chunks with one hash but different bytes are left alone. Only chunks whose hash repeats are read for
    comparison.
    """
    spark = docs.sparkSession
    places = materialize(_placed_chunks(docs), job_dir(spark, "line_chunks"))
    hashes = places.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    places = materialize(places.join(hashes, "hash"), job_dir(spark, "repeated_hashes"))
    same = _with_bytes(docs, places).groupBy("hash", "chunk").agg(F.min(F.struct("doc_id", "line", "end")).alias("first"))
    same = same.groupBy("hash").agg(F.count("*").alias("texts"), F.min("first").alias("first")).where("texts = 1").select("hash", "first")
    found = places.join(materialize(same, job_dir(spark, "first_chunks")), "hash").where(F.struct("doc_id", "line", "end") != F.col("first"))
    return found.select("doc_id", "line", "end", "hash", F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.end")).otherwise(0).alias("keep"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, removed_lines, removed_words, text`` of every document, its text without repeated chunks.

    What is left keeps its lines and their order, and every line that had words still
    stands somewhere. Null texts stay null and texts without repeats stay as they are. A
    row without an id is left alone. Of rows that repeat an id, each loses only chunks
    that it holds itself.
    """
    removed = repeated_chunks(docs).groupBy("doc_id").agg(F.collect_set(F.struct("line", "end", "hash", "keep")).alias("chunks"))
    removed = materialize(removed.withColumnRenamed("doc_id", "of"), job_dir(docs.sparkSession, "removed_chunks"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("removed_lines", pa.int64()), ("removed_words", pa.int64()), ("text", pa.string())])
        for batch in batches:
            for k in range(0, len(batch), 256):
                some, rows = batch.slice(k, 256), []
                for doc_id, text, chunks in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), some["chunks"].to_pylist()):
                    lines, words = set(), 0
                    if chunks and text is not None:
                        split = text.encode().split(b"\n")
                        for chunk in _standing(split, chunks):
                            lines.update(range(max(chunk["line"], chunk["keep"]), chunk["end"]))
                        words = sum(len(split[i].split()) for i in lines)
                        text = b"\n".join(line for i, line in enumerate(split) if i not in lines).decode()
                    rows.append({"doc_id": doc_id, "removed_lines": len(lines), "removed_words": words, "text": text})
                yield pa.RecordBatch.from_pylist(rows, kinds)

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(removed, F.col("doc_id") == F.col("of"), "left")
    return rows.select("doc_id", "text", "chunks").mapInArrow(rewrite, "doc_id bigint, removed_lines bigint, removed_words bigint, text string")
