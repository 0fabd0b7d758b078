"""Groups of linked rows, found on the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from journalstate.sources.storage import new_location


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    What follows starts from these files: it neither repeats the work before
    them nor needs it again when an executor is lost.
    """
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a, b): the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest it knows.  Every step is
    one grouped minimum, which is combined before the shuffle, and one join
    with a single row per node, so a node with very many links is split like
    any skewed join.  The number of rounds grows with the logarithm of the
    longest chain.  Self-links are allowed; an empty table gives an empty one.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    alone = links.where("a = b").select("a", "b")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = staged(links, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x"))
            .select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))
            .where("a <> b")
            .distinct()
        )
    nodes = links.union(links.select("b", "b")).union(alone)
    return nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
