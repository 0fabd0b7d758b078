"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, tables) and returns what the next one works on;
``run`` writes every stage's result to the shared work folder and reads it
back, so a lost executor costs one stage at most.

Documents without a doc_id go through all stages; where a stage looks documents
up again, their text stands for the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from journalstate.llm.components import staged
from journalstate.llm.contamination import contained_items
from journalstate.llm.mixing import mix_sources
from journalstate.llm.near_text import near_duplicates
from journalstate.llm.repeated_lines import drop_repeated_lines
from journalstate.llm.toxicity import fit_toxicity, toxicity_scores


def _id() -> Column:
    """The id of a document, or a hash of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select(F.col("doc_id").alias("__id")).distinct()
    return docs.withColumn("__id", _id()).join(rejected, "__id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents, with or without an id, that the toxicity model, fitted on the labelled ones, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return _without(docs, toxicity_scores(docs.withColumn("doc_id", _id()), model).where("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those left without text go.

    Near copies of whole documents stay complete for the next stage, which
    would not know what is left of them.  Rows without an id stay as they are.
    """
    cleaned = drop_repeated_lines(docs, keep_copies=True).where("n_dropped = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows without an id only equal texts go."""
    return _without(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents, with or without an id, that contain no benchmark item."""
    return _without(docs, contained_items(docs.withColumn("doc_id", _id()), spark.read.parquet(f"{tables}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix: the documents it takes words from, with their share and their places in it.

    Rows without an id keep their pieces too.
    """
    plan = mix_sources(docs.withColumn("doc_id", _id())).where("size(pieces) > 0").select(F.col("doc_id").alias("__id"), "target", "pieces")
    return docs.withColumn("__id", _id()).join(plan.dropDuplicates(["__id"]), "__id").drop("__id")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
