"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A document is the set of its word shingles. Its signature holds, for each of 104
hash functions, 16 bits of the least hash over the set, so two signatures differ
in a value with about the probability by which the sets differ. The first 40
values form 8 chunks of 5. If they differ in at most 15 places, some chunk has at
most one difference, and leaving out each value of a chunk in turn gives the pair
a common key. Every pair within 15 differences is thus found, and most pairs
slightly above. All 104 values and the sizes of the sets then tell which of the
found pairs can be alike enough.

Equal sets are handled as one. Close pairs join sets into families, and only a
spanning forest of these pairs leaves a task. Inside a family, full sets are
compared, again without listing the pairs of a group. A large group is cut into
parts that each also hold a few leaders of the group. That joins most near copies,
and only what is still apart from them is compared with all parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.llm.components import component_ids
from recordweave.llm.texts import blank_separated_words, id_text_pieces, row_key, sorted_groups
from recordweave.session import job_dir, materialize

CHUNKS, CHUNK = 8, 5
VALUES = CHUNKS * CHUNK
SIGNATURE = VALUES + 64
BUCKET_PART = 1000
FAMILY_PART = 500_000
BROADCAST_ROWS = 500_000

_ODD = (np.random.default_rng(7).integers(0, 1 << 63, SIGNATURE + VALUES + 2, np.uint64) << np.uint64(1)) | np.uint64(1)


def _mix(values: np.ndarray, odd: np.uint64) -> np.ndarray:
    mixed = values * odd
    return mixed ^ (mixed >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = blank_separated_words(text)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = _mix(runs ^ hashes[k : k + len(runs)], _ODD[0])
    return np.unique(runs)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit MinHash values for each set that is not empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(x) for x in sets[:-1]])
    least = np.stack([np.minimum.reduceat(_mix(joined, odd), starts) for odd in _ODD[2 : 2 + SIGNATURE]], axis=1)
    return (_mix(least, _ODD[1]) >> np.uint64(48)).astype(np.uint16)


def bucket_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature a key per value: the other four values of its chunk in 64 bits, scrambled by place."""
    chunks = signed[:, :VALUES].reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.zeros((len(signed), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        for place, value in enumerate(v for v in range(CHUNK) if v != left_out):
            keys[:, :, left_out] |= chunks[:, :, value] << np.uint64(16 * place)
    places = _ODD[2 + SIGNATURE :]
    return _mix(keys.reshape(-1, VALUES) ^ places, places)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel(), kind))


def signed_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``doc_id, text`` the size of its shingle set, a 128-bit mark of the set, signature and keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_pieces(batches):
            sets = [shingle_set(text, width) for text in texts]
            filled = [x if len(x) else np.zeros(1, np.uint64) for x in sets]
            signed = signatures(filled)
            marks = np.array([(xxhash.xxh3_64_intdigest(x.tobytes()), xxhash.xxh64_intdigest(x.tobytes())) for x in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), _lists(signed.view(np.int16), pa.int16()), _lists(bucket_keys(signed).view(np.int64), pa.int64())],
                names=["doc_id", "n_shingles", "mark", "check", "signature", "keys"],
            )

    kinds = "doc_id bigint, n_shingles bigint, mark bigint, check bigint, signature array<smallint>, keys array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, kinds)


def most_different(percent: int) -> int:
    """Differing values that a pair alike by ``percent`` exceeds about once in 30,000 times."""
    apart = 1 - percent / 100
    return math.ceil(SIGNATURE * apart + 4 * math.sqrt(SIGNATURE * apart * (1 - apart)))


def spanning_links(group: pa.Table, alike) -> pa.RecordBatch:
    """Links ``a, b`` that join the rows of two parts as all their links would.

    ``alike(i, rest)`` tells which rows of ``rest`` are linked with row ``i``. Rows that
    are already joined, here or by an equal ``component``, are not compared again.
    """
    part, node = group["part"].to_numpy(), group["node"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    label, found = np.arange(len(part)), []
    if "component" in group.column_names:
        label = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
    for i in np.flatnonzero(part == low):
        rest = np.arange(i + 1, len(part)) if low == high else np.flatnonzero(part == high)
        rest = rest[label[rest] != label[i]]
        linked = rest[alike(i, rest)] if len(rest) else rest
        if len(linked):
            joined, first = np.unique(label[linked], return_index=True)
            found += [(node[i], node[k]) for k in linked[first]]
            label[np.isin(label, joined)] = label[i]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def leaders() -> Column:
    """Up to three nodes of a group, which stand for it in each of its parts."""
    return F.array(F.min("node"), F.max("node"), F.min_by("node", F.xxhash64("node")))


def joined_groups(nodes: DataFrame, groups: DataFrame, add_data: Callable[[DataFrame], DataFrame], search: Callable) -> DataFrame:
    """``node, component`` as all links between members of one group would join them.

    ``nodes`` has ``group, node`` and ``groups`` has ``group, parts, leaders``. ``add_data``
    adds what ``search`` compares to rows with a ``node``; ``search`` gives the links of
    rows sorted by ``group, low, high``.

    Each member is first compared inside its part, which also holds the group's leaders.
    In groups that this does not join, the members outside the most frequent component
    are then compared with all parts. The rows sent thus grow with the size of a group
    and with the number of its members that are apart.
    """
    store = lambda df, name: materialize(df, job_dir(nodes.sparkSession, name))
    own = F.pmod(F.hash("node"), F.col("parts"))

    def links(dealt: DataFrame) -> DataFrame:
        places = ["group", "low", "high"]
        return store(dealt.repartition(*places).sortWithinPartitions(*places).mapInArrow(search, "a bigint, b bigint").distinct(), "group_links")

    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    places = F.when(F.array_contains("leaders", F.col("node")), everywhere).otherwise(F.array(own))
    members = nodes.join(groups, "group").select("group", "node", places.alias("places"))
    first = add_data(members).withColumn("part", F.explode("places")).drop("places")
    found = links(first.withColumns({"low": F.col("part"), "high": F.col("part")}))
    components = component_ids(found)

    large = groups.where("parts > 1").select("group", "parts")
    if large.isEmpty():
        return components
    components = store(components, "group_components")
    placed = nodes.join(large, "group").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = store(placed.select("group", "node", "parts", "component"), "large_groups")
    sizes = placed.groupBy("group", "component").agg(F.count("*").alias("size"))
    apart = (F.sum("size") - F.max("size")) / F.sum("size")
    split = sizes.groupBy("group").agg(F.max_by("component", F.struct("size", "component")).alias("main"), apart.alias("apart")).where("apart > 0")
    split = store(placed.join(split, "group").withColumn("apart_parts", F.ceil(F.col("apart") * F.col("parts")).cast("int")), "split_groups")
    if split.isEmpty():
        return components

    place = lambda part, low, high: F.struct(part.alias("part"), low.alias("low"), high.alias("high"))
    mine = -1 - F.pmod(F.hash("node"), F.col("apart_parts"))
    met = F.transform(F.sequence(F.lit(1), F.col("apart_parts")), lambda k: place(own, -k, own))
    meets = F.transform(everywhere, lambda k: place(mine, mine, k))
    places = F.when(F.col("component") != F.col("main"), F.concat(met, meets)).otherwise(met)
    rest = split.select("group", "node", "component", places.alias("places"))
    rest = add_data(rest).withColumn("place", F.explode("places")).select("*", "place.*").drop("place", "places")
    return component_ids(found.union(links(rest)))


def close_families(keys: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of sets joined by pairs whose signatures and sizes allow ``percent``.

    ``keys`` has ``group, node`` for every key of a set, ``nodes`` has ``node, size, signature``.
    """
    most = most_different(percent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group", "low", "high"]):
            size = group["size"].to_numpy()
            signed = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE)

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                fits = 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
                fits[fits] = (signed[rest[fits]] != signed[i]).sum(axis=1) <= most
                return fits

            yield spanning_links(group, alike)

    buckets = keys.groupBy("group").agg(F.count("*").alias("members"), leaders().alias("leaders")).where("members > 1")
    buckets = buckets.select("group", F.ceil(F.col("members") / BUCKET_PART).cast("int").alias("parts"), "leaders")
    buckets = materialize(buckets, job_dir(keys.sparkSession, "buckets"))
    return joined_groups(keys, buckets, lambda members: members.join(nodes, "node"), search)


def confirmed_components(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of the documents of families joined by full sets alike by ``percent``.

    ``families`` has ``group, node, size``. Up to a bounded number, the ids are sent
    to the texts, which then are not shuffled as a whole.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group", "low", "high"]):
            sets = [shingle_set(text, width) for text in group["text"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            starts = np.cumsum(sizes) - sizes
            distinct, shingles = np.unique(np.concatenate(sets), return_inverse=True)

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                own = np.zeros(len(distinct), np.int64)
                own[shingles[starts[i] : starts[i] + sizes[i]]] = 1
                common = np.add.reduceat(own[shingles], starts)[rest]
                return 100 * common >= percent * (sizes[rest] + sizes[i] - common)

            yield spanning_links(group, alike)

    store = lambda df, name: materialize(df, job_dir(docs.sparkSession, name))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))

    def with_texts(members: DataFrame) -> DataFrame:
        wanted = store(members, "wanted_texts")
        return texts.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, "node")

    families = store(families, "families")
    parts = F.ceil(F.sum("size") / FAMILY_PART).cast("int")
    groups = store(families.groupBy("group").agg(parts.alias("parts"), leaders().alias("leaders")), "family_parts")
    return joined_groups(families.select("group", "node"), groups, with_texts, compare)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``doc_id, text``.

    Documents are linked if their sets of shingles of ``width`` words are alike by
    ``percent`` or more (common shingles to all shingles of both).
    ``component_id`` is the least id reachable by links; ``kept`` marks the document
    that has it. Texts without words, null ones included, are linked with nothing, and so
    is a row without an id, which has no component and is kept. Rows that repeat an
    id are one document.
    """
    spark = docs.sparkSession
    store = lambda df, name: materialize(df, job_dir(spark, name))
    signed = store(signed_documents(docs, width), "signatures")
    sets = store(signed.where("n_shingles > 0 and doc_id is not null").groupBy("mark", "check").agg(F.min("doc_id").alias("node")), "shingle_sets")
    # Of several texts under one id the one with the least mark is compared.
    nodes = signed.where("n_shingles > 0").join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    nodes = nodes.groupBy("doc_id").agg(F.min_by(F.struct("n_shingles", "signature", "keys"), F.struct("mark", "check")).alias("first")).select("doc_id", "first.*")
    nodes = store(nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "signature", "keys"), "shingle_set_keys")

    keys = nodes.select(F.explode("keys").alias("group"), "node")
    families = close_families(keys, nodes.select("node", "size", "signature"), percent).withColumnRenamed("component", "group")
    components = confirmed_components(families.join(nodes.select("node", "size"), "node"), docs, width, percent)
    labels = sets.join(components, "node", "left").select("mark", "check", F.coalesce("component", "node").alias("component"))
    found = signed.select("doc_id", "n_shingles", "mark", "check").join(store(labels, "set_components"), ["mark", "check"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near duplicates.

    Rows are told apart by id and text together, so null ids and ids with several texts do no harm, and of
    equal rows one stays. A hash decides which row of a group that is. Texts without words stay.
    """
    spark, key = docs.sparkSession, row_key(docs)
    store = lambda df, name: materialize(df, job_dir(spark, name))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), width, percent)
    dropped = store(found.where(~F.col("kept")).select("doc_id").distinct(), "dropped_documents")
    repeated = store(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_documents")
    kept = docs.join(dropped, key == dropped["doc_id"], "left_anti")
    once = kept.join(repeated, key == repeated["doc_id"], "left_anti")
    return once.unionByName(kept.join(repeated, key == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"]))
