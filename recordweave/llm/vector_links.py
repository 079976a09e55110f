"""Near-equal vectors of one label by lattice hashing.

Ten tables each project a vector twice into eight dimensions and take the nearest
points of the E8 lattice. Near vectors mostly fall to the same pair of points. A
vector is also put under a neighbouring point, on the side towards which it lies,
in the projection that is farther from its lattice point. Vectors that share a
key are compared by cosine, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.llm.components import component_ids
from recordweave.llm.near_duplicates import spanning_links
from recordweave.llm.texts import sorted_groups
from recordweave.session import job_dir, materialize

TABLES = 10
# Sets the size of lattice cells: neighbouring lattice points lie sqrt(2) apart.
SCALE = 1.5
BUCKET_PART = 1000


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest points of the E8 lattice: whole numbers or halves, with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_keys(vectors: np.ndarray) -> np.ndarray:
    """Two 64-bit keys per table for each vector of length 1."""
    rng = np.random.default_rng(11)
    size = vectors.shape[1]
    odd = (rng.integers(0, 1 << 63, (TABLES, 16), np.uint64) << np.uint64(1)) | np.uint64(1)
    keys = []
    for table in range(TABLES):
        axes = rng.normal(size=(size, 16))
        # Longer vectors of length 1 have smaller parts.
        axes *= SCALE * np.sqrt(size / 8 / (axes**2).sum(axis=0))
        placed = vectors @ axes
        points = [lattice_point(placed[:, :8]), lattice_point(placed[:, 8:])]
        off = [placed[:, :8] - points[0], placed[:, 8:] - points[1]]
        first = ((off[0] ** 2).sum(axis=1) > (off[1] ** 2).sum(axis=1))[:, None]
        beside = [lattice_point(points[k] + 2.2 * off[k]) for k in (0, 1)]
        for pair in (points, [np.where(first, beside[0], points[0]), np.where(first, points[1], beside[1])]):
            cells = (2 * np.hstack(pair)).astype(np.int64).view(np.uint64) * odd[table]
            mixed = cells.sum(axis=1, dtype=np.uint64)
            keys.append(mixed ^ (mixed >> np.uint64(29)) ^ np.uint64(table))
    return np.stack(keys, axis=1).view(np.int64)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows with a label and an id whose vectors are finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return rows.where(F.coalesce(usable, F.lit(False)))


def paired_parts(rows: DataFrame, parts: Column, group: str) -> DataFrame:
    """Deal the rows of each group to tasks that each see two parts of it, ``low`` and ``high``.

    Any two rows of a group meet in the task of their parts, so no task holds a large
    group. Rows are sorted by group and parts.
    """
    rows = rows.withColumn("part", F.pmod(F.hash("node"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    return rows.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def vector_links(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of equal labels are linked if their cosine, in double precision, is
    ``cosine`` or more. Null, zero and non-finite vectors, those of another length
    and rows without a label are linked with nothing. Equal vectors are compared once
    and counted with all their rows. ``component_id`` is the least id reachable, and
    ``kept`` marks its row.
    """
    spark = rows.sparkSession
    store = lambda df, name: materialize(df, job_dir(spark, name))
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = usable_vectors(rows).groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(x) for x in batch["embedding"].to_pylist()]
            # Scaling by the greatest part first keeps squares of very large and small parts finite.
            vectors = [x / np.abs(x).max() for x in vectors]
            keys = np.zeros((len(vectors), 2 * TABLES), np.int64)
            for size in {len(x) for x in vectors}:
                of = [i for i, x in enumerate(vectors) if len(x) == size]
                unit = np.array([vectors[i] for i in of])
                keys[of] = lattice_keys(unit / np.linalg.norm(unit, axis=1, keepdims=True)) ^ size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    signed = store(distinct.mapInArrow(sign, "label int, embedding array<double>, node bigint, copies bigint, keys array<bigint>"), "vector_keys")
    keys = signed.select("node", F.explode(F.array_distinct(F.transform("keys", lambda key: F.xxhash64("label", key)))).alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keys.join(store(buckets, "vector_buckets"), "key")
    hashed = signed.select("node", "embedding", "copies", F.array_distinct(F.transform("keys", lambda key: F.xxhash64("label", key))).alias("keys"), "label")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            node, part, copies, label = (group[name].to_numpy() for name in ("node", "part", "copies", "label"))
            vectors = group["embedding"].to_pylist()
            size = np.array([len(x) for x in vectors])
            unit = np.zeros((len(vectors), size.max()))
            for i, x in enumerate(vectors):
                unit[i, : len(x)] = np.array(x) / np.abs(x).max()
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            key, own = group["key"][0].as_py(), [np.array(x) for x in group["keys"].to_pylist()]
            width = max(map(len, own))
            own = np.stack([np.pad(x, (0, width - len(x)), mode="edge") for x in own])
            linked = lambda i, rest: (unit[rest] @ unit[i] >= cosine) & (size[rest] == size[i]) & (label[rest] == label[i])
            links = np.zeros(len(part), np.int64)
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            for i in np.flatnonzero(part == low):
                rest = np.arange(i + 1, len(part)) if low == high else np.flatnonzero(part == high)
                near = rest[linked(i, rest)]
                # A pair that shares several keys is counted under the least of them.
                common = own[near][:, :, None] == own[i]
                least = np.where(common.any(axis=2), own[near], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
                near = near[least == key]
                links[i] += copies[near].sum()
                links[near] += copies[i]
            joined = spanning_links(group, linked)
            counted = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([joined["a"], pa.array(node[counted])]), pa.concat_arrays([joined["b"], pa.array(node[counted])]), pa.array(np.concatenate([np.zeros(len(joined), np.int64), links[counted]]))],
                names=["a", "b", "links"],
            )

    parts = F.ceil(F.col("members") / BUCKET_PART).cast("int")
    found = store(paired_parts(shared.join(hashed, "node"), parts, "key").select("key", "low", "high", "part", "node", "embedding", "copies", "keys", "label").mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector_links")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = component_ids(found.select("a", "b"))
    labelled = signed.select("node", "label", "embedding", "copies").join(counts, "node", "left").join(components, "node", "left")
    labelled = labelled.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    result = rows.join(store(labelled, "vector_components"), ["label", "embedding"], "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
