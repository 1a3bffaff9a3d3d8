"""Documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept, as a table written to
the shared folder:

1. documents that the quality policy rejects are left out;
2. later copies of repeated line runs are deleted from the texts;
3. of near-duplicate documents, one stays;
4. documents that hold benchmark items are left out;
5. the rest is packed into sequences of 1024 token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from extlog.llm import decontamination, line_runs, packing, quality, simhash
from extlog.llm.tables import read, stored
from extlog.llm.tokens import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.accepted(docs)


def deduplicated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return line_runs.without_repeated_runs(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return simhash.without_near_duplicates(docs, radius=4, width=4)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; items of under five words are no evidence."""
    items = read(spark, tables_dir, "benchmark").where(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")) >= 5)
    return decontamination.without_items(docs, items)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.packed_texts(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", deduplicated_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a collection."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
