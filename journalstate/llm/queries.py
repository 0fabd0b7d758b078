"""Whole-table runs of the corpus operators: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.llm.contamination import contained_items
from journalstate.llm.divergence import source_divergence
from journalstate.llm.main_text import extract_main_text
from journalstate.llm.mixing import mix_sources
from journalstate.llm.near_text import near_duplicates
from journalstate.llm.near_vectors import near_vectors
from journalstate.llm.quality import fit_quality, quality_scores
from journalstate.llm.repeated_lines import drop_repeated_lines
from journalstate.llm.surrogates import replace_entities
from journalstate.llm.toxicity import fit_toxicity, toxicity_scores
from journalstate.llm.url_rules import judge_urls, site_rule


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = _table(spark, tables, "documents")
    return quality_scores(docs, fit_quality(docs, _table(spark, tables, "labels")))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = _table(spark, tables, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, _table(spark, tables, "labels")))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return near_vectors(_table(spark, tables, "embeddings"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])
    mixed = mix_sources(_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def documents_without_personal_data(spark: SparkSession, tables: str, key: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates.

    Whoever knows ``key`` can work out the surrogate of a number or name and
    look for it, so keep it secret.
    """
    return replace_entities(_table(spark, tables, "documents"), key)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_duplicates(_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that earlier documents hold too."""
    return drop_repeated_lines(_table(spark, tables, "documents"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables, "pages"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a crawl may use each page, by rules for sites and paths."""
    rules = [
        site_rule("org/", "allow"),
        site_rule("example.org/es/", "block"),
        site_rule("example.org/en/1", "block"),
        site_rule("com/fr/", "allow"),
        site_rule("com/de/", "block"),
    ]
    return judge_urls(_table(spark, tables, "pages").select("page_id", "url"), rules)


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms each favours."""
    return source_divergence(_table(spark, tables, "documents"))
