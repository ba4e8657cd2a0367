"""From raw documents to training tokens: the corpus pipeline, stage by stage.

Each stage takes the documents that the one before it wrote and works on all
of them.  Quality rules drop poor documents and boilerplate lines, one document
of each group of near-duplicates stays, documents with benchmark passages go,
personal data is masked, and what remains is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe import encode_documents
from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.jaccard import keep_one_of_each
from tidewater.llm.line_quality import clean_documents
from tidewater.llm.pii import mask_documents
from tidewater.llm.tables import stored
from tidewater.llm.vocabulary import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; remove lines common on their host."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_documents(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ids of each text."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data", personal_data),
    ("token_encoding", token_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace("_", "-"), compression="zstd")
    return docs
