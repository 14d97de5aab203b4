"""Corpus operators applied to the tables of a folder.

Every job takes a session and a folder with ``documents``, ``pages`` and
``benchmark`` tables and returns a DataFrame with one row per document or page.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import (decontamination, line_quality, near_duplicates, page_text, ranked_search,
                        secret_scan, source_mixing, token_counts, token_files, url_filter,
                        web_archive)
from quarry.session import scratch_path
from quarry.sources.tables import read_table

#: Sections of example sites, by host and path.
SITE_RULES = [url_filter.Rule("com/", "allow"), url_filter.Rule("example.com/en/", "block"),
              url_filter.Rule("www.example.com/en/", "allow"),
              url_filter.Rule("net/es/", "block"), url_filter.Rule("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files under the scratch folder and read them back."""
    files = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), files,
                                  tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return source_mixing.mixing_report(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line and word statistics of every document and whether it is worth keeping."""
    return line_quality.judge_documents(read_table(spark, folder, "documents")).drop("removed_lines")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), SITE_RULES,
                                 docs=read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that every document repeats verbatim."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates to which every document belongs."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives under the scratch folder and read their records back."""
    archives = scratch_path(spark, "archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), archives)
    return web_archive.read_archives(spark, archives)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))
