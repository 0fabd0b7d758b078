"""Fixity audit of web archives by hash trees.

Replicas of an archive are compared without moving their records: each side
hashes its records where they lie, then ranges of offsets, then ranges of
ranges up to one root per file.  Where roots agree the file is sound; where they
differ, only the mismatching branches are followed down.  There, records are
matched by their ids, so one that has only moved isn't taken for damaged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from journalstate.llm.components import staged

# Bytes of a file that one leaf covers, and children of a node.
LEAF_BYTES = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, pages_per_file: int = 512) -> DataFrame:
    """(file, record_id, record): pages as the records of web archive files.

    Takes (page_id, url, html).  A file holds the pages of ``pages_per_file``
    consecutive ids, so its records are laid out within one small group.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    number = F.coalesce(F.floor(F.col("page_id") / pages_per_file), F.lit(-1))
    return pages.select(
        F.format_string("pages-%08d.warc", number).alias("file"), F.col("page_id").cast("long").alias("record_id"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record")
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, length, record_id, digest) of archive records (file, record_id, record) in the order of their ids.

    Contents are hashed where they are read; only lengths and hashes move to
    work out where each record starts.  Null contents equal empty ones.
    """
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    hashed = records.select("file", "record_id", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record_id", "digest")


def _parents(nodes: DataFrame, width: int, *content: str) -> DataFrame:
    """The next level: one hash over the children, in order, of each range ``width`` times as wide."""
    children = F.array_sort(F.collect_list(F.struct("node", *content)))
    return (
        nodes.groupBy("file", F.floor(F.col("node") / width).alias("parent"))
        .agg(F.sha2(F.to_json(children), 256).alias("digest"))
        .withColumnRenamed("parent", "node")
    )


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, record_id, length, state) of records on which two replicas differ.

    Both hold (file, offset, length, record_id, digest), as ``record_hashes``
    gives them.  ``state`` is "damaged" where both hold the record with other
    contents, "missing" where only the original holds it (or holds it more
    often) and "added" where only the replica does.  Offset and length are the
    original's, for added records the replica's.  Records that lie elsewhere
    because one before them was lost or changed its length are not reported.

    A null file, offset or record_id is a value of its own.  Equal tables, also
    empty ones, give an empty result.  Further columns are ignored.
    """
    entry = ["length", "record_id", "digest"]
    sides = [
        staged(s.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).alias("node"), *entry), "record-hashes")
        for s in (original, replica)
    ]
    levels = [[staged(_parents(s, LEAF_BYTES, *entry), "fixity-leaves") for s in sides]]
    top = max(side.agg(F.max("node")).first()[0] or 0 for side in levels[0])
    while top > 0:
        levels.append([_parents(side, FANOUT, "digest") for side in levels[-1]])
        top //= FANOUT
    suspects = None
    for a, b in reversed(levels):
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT)
            a, b = (x.join(suspects, (x["file"] == suspects["f"]) & (parent == suspects["n"]), "left_semi") for x in (a, b))
        differ = a.join(b.withColumnRenamed("digest", "other"), ["file", "node"], "full").where("NOT digest <=> other")
        suspects = differ.select(F.col("file").alias("f"), F.col("node").alias("n"))
    suspects = staged(suspects, "suspect-ranges")
    in_range = F.floor(F.col("node") / LEAF_BYTES)
    held = reduce(
        DataFrame.unionByName,
        (
            s.join(suspects, (s["file"] == suspects["f"]) & (in_range == suspects["n"]), "left_semi").withColumn("times", F.lit(times))
            for s, times in zip(sides, (1, -1))
        ),
    )
    place = F.min(F.struct(F.col("times") < 0, "node", "length"))
    uneven = held.groupBy("file", *entry).agg(F.sum("times").alias("more"), place.alias("at")).where("more <> 0")
    lost, gained = F.max("more") > 0, F.min("more") < 0
    state = F.when(lost & gained, "damaged").when(lost, "missing").otherwise("added")
    found = uneven.groupBy("file", "record_id").agg(F.min("at").alias("at"), state.alias("state"))
    return found.select("file", F.col("at.node").alias("offset"), "record_id", F.col("at.length").alias("length"), "state")
