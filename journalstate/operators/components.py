"""Groups of linked rows, found on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from journalstate.operators.common import join_lookup
from journalstate.sources.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    Each round first sets aside the nodes whose only neighbour is smaller: they
    belong wherever that neighbour belongs, and nothing else hangs on them.
    Among the rest, each node hands its larger neighbours, then its smaller
    ones, to the smallest it knows, which leaves more such nodes for the next
    round.  So finished groups drop out and the rounds soon work on few links.
    At the end the nodes set aside take their neighbour's component, last round
    first.

    Links are matched with a single row per node, which keeps nodes with very
    many links out of the shuffle.  The number of rounds grows with the
    logarithm of the longest chain.  Self-links are allowed; an empty table
    gives an empty one.
    """
    links = staged(links.where("a IS NOT NULL AND b IS NOT NULL"), "all-links")
    found = links.where("a = b").select("a", "b")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rounds = []
    while not (links := staged(links, "links")).isEmpty():
        both = links.union(links.select("b", "a"))
        nodes = staged(both.groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("n")), "linked-nodes")
        rounds.append(nodes.where("n = 1 AND b < a").select("a", "b"))
        links = _nearer_links(links, nodes.where("n > 1 OR b > a"))
    settled = None
    for aside in reversed(rounds):
        if settled is not None:
            named = aside.groupBy("b").agg(F.count("*").alias("n"))
            component = named.join(settled.toDF("b", "m"), "b", "left").select("b", F.coalesce("m", "b").alias("m"), "n")
            aside = staged(join_lookup(aside, component, "b", "n").select("a", F.col("m").alias("b")), "components")
        settled = aside if settled is None else settled.union(aside)
    if settled is not None:
        found = found.union(settled).union(settled.select("b", "b"))
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _nearer_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links (larger a, smaller b) between ``nodes``, moved to the smallest neighbours.

    ``nodes`` has each node a that takes part, its smallest neighbour b and its
    number of links n.
    """
    inner = join_lookup(links, nodes.select("a", "n"), "a", "n")
    least = nodes.select(F.col("a").alias("b"), F.least("a", "b").alias("m"), "n")
    larger = join_lookup(inner, least, "b", "n").select("a", F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    return (
        join_lookup(larger, least, "a", "n")
        .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x"))
        .select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))
        .where("a <> b")
        .distinct()
    )
