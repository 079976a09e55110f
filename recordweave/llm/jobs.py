"""The corpus jobs by name, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordweave.llm import decontamination, licenses, line_chunks, mixing, near_duplicates, packed_ids, page_text, quality, token_counts, vector_links
from recordweave.session import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weights takes of each."""
    return mixing.mix_documents(read_table(spark, base_dir, "documents"))


def pack_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the packed corpus."""
    return packed_ids.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    return decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return quality.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are alike by 85 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85)


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every whole document, and whether they exceed a context of 4096."""
    return token_counts.token_counts(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in the documents, with their coverage and place."""
    return licenses.license_statements(read_table(spark, base_dir, "documents"))


def near_equal_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_links.vector_links(read_table(spark, base_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return line_chunks.remove_repeated_chunks(read_table(spark, base_dir, "documents"))


def extract_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page, without the template of its site."""
    return page_text.page_texts(read_table(spark, base_dir, "pages"))
