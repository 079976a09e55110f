"""From raw documents to packed token ids: quality, near duplicates, benchmark passages, mix, ids.

Every stage takes all documents that the one before kept. ``run`` writes each
stage's result as Parquet under ``spark.checkpoint.dir`` and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordweave.llm import decontamination, mixing, near_duplicates, packed_ids, quality
from recordweave.llm.jobs import tokenizer_file
from recordweave.llm.texts import row_key
from recordweave.session import job_dir, materialize, read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that rules learnt from the labelled ones accept; each row is judged by its own text."""
    return quality.accepted_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group alike by 80 % of their five-word shingles; of equal rows one stays."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in passages of the benchmark.

    Rows are told apart by id and text together, so null and repeated ids are judged by their own text.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    marked = decontamination.contamination(keyed, read_table(spark, base_dir, "benchmark"))
    found = materialize(marked.where("contaminated").select("doc_id").distinct(), job_dir(spark, "contaminated_documents"))
    return docs.join(found, row_key(docs) == found["doc_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents in shares that follow the sources' weights, some more than once."""
    return mixing.take_mix(docs, mixing.plan_mix(mixing.sized_documents(docs)))


def pack_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the packed token ids."""
    return packed_ids.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_to_weights),
    ("token ids", pack_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir`` and return the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), job_dir(spark, f"pipeline_{name.replace(' ', '_')}"))
    return docs
