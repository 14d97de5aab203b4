"""From raw documents to token files, in five stages.

Each stage works on what the one before kept: quality rules, near-duplicates,
benchmark passages, mixing of sources, token files.  ``run`` writes every
stage's result to the shared scratch folder and reads it again, so a lost
executor never costs more than one stage.

Documents with a null, empty or very short text go in the first stage.  A null
source is a source of its own.  Of equal or similar documents the one with the
smallest ``doc_id`` stays.  An empty table passes through all stages and gives no
rows.  Other columns are kept up to the token files, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, line_quality, near_duplicates, source_mixing, token_files
from quarry.llm.jobs import tokenizer_file
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and lines that many documents of a source share."""
    return line_quality.clean_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares at least 80 % of its shingles."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources until their shares match the weights."""
    return source_mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files; the result lists every document with its place in them."""
    files = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, files, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    path = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
