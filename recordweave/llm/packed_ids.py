"""Token ids of a corpus in fixed-width bit packing.

A stored corpus is a Parquet folder with one row per block, in document order:
``shard, start, doc_ids, lengths, packed``. ``packed`` holds the ids of the
block's whole documents one after another, each in the least number of bits that
fits the vocabulary, lowest bit first. ``start`` counts the ids before the block
in its shard. As all ids are equally wide, any range of a block is unpacked by
numpy without reading what lies before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.session import job_dir

BLOCK_BYTES = 1 << 21
PART_WORDS = 1 << 19
WORDS_BETWEEN_TASKS = 100_000
BLOCKS = "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, packed binary"

# Characters with the Unicode property White_Space beyond ASCII, by the length of their UTF-8 form.
BLANKS_2 = [int.from_bytes(c.encode()) for c in "\x85\xa0"]
BLANKS_3 = [int.from_bytes(c.encode()) for c in "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]


def id_bits(vocabulary: int) -> int:
    """Bits that hold every id of a vocabulary of this size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first; the last byte is filled with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    digits = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(digits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` of a packed block, as unsigned 32-bit integers."""
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first : ((start + count) * bits + 7) // 8]
    if bits in (8, 16, 32):
        return data.view(f"<u{bits // 8}").astype(np.uint32)
    digits = np.unpackbits(data, bitorder="little")[start * bits - first * 8 :][: count * bits]
    return digits.reshape(count, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def word_starts(data: np.ndarray, edges: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Places in UTF-8 texts that no token of a byte-level tokenizer spans.

    ``edges`` are the places in ``data`` at which texts begin and end. Texts are cut
    before a space and a word's character and behind ASCII letters, but never within
    one of the strings ``whole``, which the tokenizer looks for first.
    """
    space = data == 0x20
    letter = ((data | 0x20) - np.uint8(0x61)) < 26
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = space[:-1] & ~(space | ((data - np.uint8(0x09)) < 5))[1:]
    wide = np.flatnonzero(begins[:-2] & (data[1:] >= 0x80))
    padded = np.append(data, np.zeros(3, np.uint8))
    two = padded[wide + 1].astype(np.uint32) << 8 | padded[wide + 2]
    begins[wide[np.isin(two, BLANKS_2) | np.isin(two << 8 | padded[wide + 3], BLANKS_3)]] = False
    begins[edges[1:] - 1] = False
    begins[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    text = data.tobytes()
    for string in whole:
        at = text.find(string)
        while at >= 0:
            begins[max(at - 1, 0) : at + len(string)] = False
            at = text.find(string, at + len(string))
    begins[edges] = True
    return np.flatnonzero(begins[:-1])


class ByteLevelEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer, as its library gives them.

    Texts are cut where the tokenizer always cuts, so every distinct word with its
    leading space is encoded once and its ids are looked up from then on. At
    ``most_words`` kept words, the store starts afresh.
    """

    def __init__(self, path: str, most_words: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bits = id_bits(vocabulary_size(path))
        self.most_words = most_words
        self.words: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def forget(self, but: int = 0) -> None:
        """Drop all kept words but the first ones, which include most of the frequent ones."""
        self.words = dict(islice(self.words.items(), but))
        self.ends = self.ends[: len(self.words) + 1].copy()
        self.ids = self.ids[: self.ends[-1]].copy()

    def _learn(self, new: list[bytes]) -> None:
        """Encode and keep new words."""
        # ASCII letters with at most a space before them are one word to the tokenizer, which writes that space as U+0120.
        plain, others = [], []
        for word in new:
            (plain if word[word[:1] == b" " :].isalpha() else others).append(word)
        written = b"\n".join(plain).decode().replace(" ", "\u0120").split("\n") if plain else []
        ids, counts = [], []
        for word in written:
            found = self.model.tokenize(word)
            ids += [token.id for token in found]
            counts.append(len(found))
        for encoding in self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False):
            ids += encoding.ids
            counts.append(len(encoding.ids))
        self.words.update(zip(plain + others, range(len(self.words), len(self.words) + len(new))))
        self.ends = np.append(self.ends, len(self.ids) + np.cumsum(counts))
        self.ids = np.append(self.ids, np.array(ids, np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many there are up to the end of each text."""
        texts = pa.array(texts.fill_null("").cast(pa.large_binary()))
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = word_starts(data, edges, self.whole)
        ends = np.append(starts[1:], len(data))
        if len(self.words) > self.most_words:
            self.forget()
        # Long texts are looked up in parts, as the places of all their ids take many times their size.
        parts = [self._look_up(data, starts[i : i + PART_WORDS], ends[i : i + PART_WORDS]) for i in range(0, len(starts), PART_WORDS)]
        upto = np.append(0, np.cumsum(np.concatenate([lengths for _, lengths in parts])))
        return np.concatenate([ids for ids, _ in parts]), upto[np.searchsorted(starts, edges[1:])]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of neighbouring words, and how many each word has."""
        places = pa.py_buffer(np.append(starts, ends[-1]))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.words]
        if new:
            self._learn(new)
        at = np.array([self.words[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        first, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(first - before, lengths) + np.arange(lengths.sum())], lengths


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteLevelEncoder:
    """The encoder that a Python worker keeps between tasks."""
    return ByteLevelEncoder(path)


def text_runs(batch: pa.RecordBatch, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with a ``text`` column in runs of about ``most_bytes`` of text, each text whole."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``doc_id, text`` and store the ids in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone. Null
    document ids come first. ``tokenizer`` is the file of a byte-level tokenizer
    that every executor can open.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])
        for batch in batches:
            for run in text_runs(batch):
                ids, ends = model.encode(run["text"])
                ids = np.insert(ids, ends, end_id)
                row = {"shard": shard, "start": start, "doc_ids": run["doc_id"].to_pylist(), "lengths": np.diff(ends, prepend=0) + 1, "packed": pack(ids, model.bits)}
                yield pa.RecordBatch.from_pylist([row], schema)
                start += len(ids)
        # Idle workers stay alive beside those of later tasks, so they give most of their memory back.
        model.forget(but=WORDS_BETWEEN_TASKS)
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(to_blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_packed(blocks: DataFrame, vocabulary: int) -> DataFrame:
    """Per stored document ``doc_id, start, n_tokens, ids_crc32``, all taken from the packed ids.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    bits = id_bits(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                ids = unpack(row["packed"], bits, 0, int(lengths.sum())).astype("<u4")
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), row["shard"], np.int32)), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    rows = blocks.mapInArrow(digests, "shard int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(shards, "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Store the ids of all texts at ``path``, or in a fresh job folder, and return what the files hold."""
    spark = docs.sparkSession
    path = path or job_dir(spark, "packed_ids")
    write_packed(docs, path, tokenizer, end_id)
    return read_packed(spark.read.parquet(path), vocabulary_size(tokenizer))


def vocabulary_size(tokenizer: str) -> int:
    """One more than the greatest id of a tokenizer file."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer).get_vocab().values()) + 1
