"""Wide rows with column families reshaped to cells and back.

A wide row has a row key, one struct column per family and a version. A cell is
``(row_key, family, qualifier, version, value)``. Gathering cells back keeps the
newest value of each cell; per row the work is bounded by the number of
qualifiers, never by the number of versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def family_fields(schema: StructType, families: Sequence[str]) -> dict[str, list[str]]:
    """Qualifiers of each family struct in a wide-row schema."""
    return {f: [x.name for x in schema[f].dataType.fields] for f in families}


def to_cells(rows: DataFrame, families: Mapping[str, Sequence[str]], row_key: str = "row_key", version: str = "version") -> DataFrame:
    """One cell per non-null field of a non-null family; values as text."""
    cells = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), F.col(fam)[q].cast("string").alias("value"))
            for fam, quals in families.items()
            for q in quals
        ]
    )
    return (
        rows.select(row_key, version, F.inline(cells))
        .where(F.col("value").isNotNull())
        .select(row_key, "family", "qualifier", version, "value")
    )


def newest_cells(cells: DataFrame, extra_order: Sequence[Column] = ()) -> DataFrame:
    """Per (row_key, family, qualifier) the value with the greatest version, ties the greatest value."""
    order = F.struct(F.col("version"), *extra_order, F.col("value"))
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.struct("value", "version"), order).alias("w")
    ).select("row_key", "family", "qualifier", "w.value", "w.version")


def from_cells(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key with a map qualifier -> newest value per family (null when the row has none)."""
    newest = newest_cells(cells.where(F.col("family").isin(list(families)) & F.col("value").isNotNull()))
    aggs = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        aggs.append(entries.alias(fam))
    grouped = newest.groupBy("row_key").agg(*aggs)
    return grouped.select(
        "row_key", *[F.when(F.size(fam) > 0, F.map_from_entries(fam)).alias(fam) for fam in families]
    )


def newest_field_writes(cells: DataFrame, families: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per row key, the newest cell write of every schema field as ``struct(version, value)`` (null if none).

    Cells of other families or qualifiers and null values are ignored; ties in
    version go to the greater value. Only the cell batch is shuffled.
    """
    known = F.lit(False)
    for fam, quals in families.items():
        known = known | ((F.col("family") == fam) & F.col("qualifier").isin(list(quals)))
    newest = newest_cells(cells.where(known & F.col("value").isNotNull()))
    aggs = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.struct("version", "value"))).alias(f"{fam}__{q}")
        for fam, quals in families.items()
        for q in quals
    ]
    return newest.groupBy("row_key").agg(*aggs)


def merge_cells(
    profiles: DataFrame, writes: DataFrame, families: Mapping[str, Sequence[str]], schema: StructType
) -> DataFrame:
    """Wide rows updated field by field with the newest cell writes.

    A cell write replaces a field when the field is null or the write's version is
    greater than the field's version: the version it was last written at
    (``_field_versions`` when the rows come from an earlier merge), else the row
    version; the stored value wins a tie. A family struct is null when none of its
    fields is set; ``version`` is the greatest version applied. The per-field
    versions are kept in ``_field_versions`` for the next merge. ``profiles`` may be
    a table bucketed on ``row_key``: the join then reads it bucket by bucket and
    shuffles only ``writes``.
    """
    has_versions = "_field_versions" in profiles.columns
    stored_cols = ["row_key", *families.keys(), F.col("version").alias("_row_version")]
    if has_versions:
        stored_cols.append("_field_versions")
    joined = profiles.select(*stored_cols).join(writes, on="row_key", how="full_outer")
    taken = []
    fams = []
    versions = []
    for fam, quals in families.items():
        fields = []
        for q in quals:
            name = f"{fam}__{q}"
            cell = F.col(name)
            current = F.col(fam)[q]
            written_at = F.coalesce(F.col("_field_versions")[name], F.col("_row_version")) if has_versions else F.col("_row_version")
            take = cell.isNotNull() & (current.isNull() | written_at.isNull() | (cell["version"] > written_at))
            typed = cell["value"].try_cast(schema[fam].dataType[q].dataType)
            value = F.when(take, typed).otherwise(current)
            fields.append((q, value))
            taken.append(F.when(take, cell["version"]))
            versions.append(F.when(take, cell["version"]).when(current.isNotNull(), written_at).alias(name))
        any_set = F.lit(False)
        for _, v in fields:
            any_set = any_set | v.isNotNull()
        fams.append(F.when(any_set, F.struct(*[v.alias(q) for q, v in fields])).alias(fam))
    version = F.greatest(F.col("_row_version"), *taken)
    return joined.select("row_key", *fams, version.alias("version"), F.struct(*versions).alias("_field_versions"))
