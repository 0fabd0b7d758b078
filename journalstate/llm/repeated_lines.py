"""Lines that recur across documents, by a log-template tree.

Boilerplate often differs in a field or two: a date, a name, a number.  Lines
are parsed like log messages: a tree of fixed depth files them by their number
of words and their first words, with numbers as variables.
Within a leaf, words that most lines don't share at their place become
variables too, and what remains is the line's template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.llm.components import staged
from journalstate.operators.common import broadcast_bounded

# Leading words that choose a branch, after the number of words.
DEPTH = 4
# Shorter lines recur by chance and stay.
LEAST_WORDS = 3
# Share of a leaf's different lines that must have a word at its place for it
# to be constant, and share of constant words that a template needs.
LEAST_SHARE = 0.25
LEAST_CONSTANT = 0.6
# A template with variable words says something new in each line unless this
# share of its words is constant and this many different lines have it.
LEAST_FIXED = 0.75
LEAST_VARIANTS = 3
# Documents of which this share of all words lies in common lines are copies.
COPY_SHARE = 0.7
# What can be constant: a word with a letter and without a number.
_WORD = r"^[^#\p{L}]*+\p{L}[^#]*+$"


def _lines(docs: DataFrame, *fields: str) -> DataFrame:
    """doc_id, place and ``fields`` of each line of ``docs``.

    Fields: mark (hash of the line), line (hash with numbers as variables),
    leaf (hash of its number of words and first words), n_words, words.

    Lines made mostly of numbers, such as the rows of a table, differ by them:
    their ``line`` is the hash of the text itself, and each is its own leaf.
    """
    masked = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.xxhash64(line).alias("mark"), F.trim(line).alias("plain"), F.trim(F.regexp_replace(line, "[0-9]+", "#")).alias("masked")),
    )
    split = F.transform(masked, lambda x: F.struct(x["mark"], x["plain"], x["masked"], F.split(x["masked"], " ").alias("words")))

    def numeric(x: Column) -> Column:
        constant = F.size(F.filter(x["words"], lambda word: word.rlike(_WORD)))
        return F.when(x["plain"] != x["masked"], constant < LEAST_CONSTANT * F.size(x["words"])).otherwise(False)

    parsed = F.transform(
        F.transform(split, lambda x: F.struct(x["mark"], x["plain"], x["masked"], x["words"], numeric(x).alias("numeric"))),
        lambda x: F.struct(x["mark"], F.xxhash64(F.when(x["numeric"], x["plain"]).otherwise(x["masked"])).alias("line"), x["words"], x["numeric"]),
    )
    of = {
        "mark": lambda x: x["mark"],
        "line": lambda x: x["line"],
        "words": lambda x: x["words"],
        "n_words": lambda x: F.size(x["words"]),
        "leaf": lambda x: F.when(x["numeric"], x["line"]).otherwise(F.xxhash64(F.size(x["words"]), F.slice(x["words"], 1, DEPTH))),
    }
    rows = F.transform(parsed, lambda x: F.struct(*[of[f](x).alias(f) for f in fields]))
    # An outer generator, since for a plain one Catalyst adds a filter that parses every text again.
    return docs.select("doc_id", F.posexplode_outer(rows).alias("place", "row")).select("doc_id", "place", "row.*")


def _in_copies(found: DataFrame, lines: DataFrame) -> DataFrame:
    """The recurring lines of documents that are copies of an earlier one as a whole.

    A copy shares most words of both documents with the one that keeps its lines.
    """
    sizes = lines.groupBy("doc_id").agg(F.sum("n_words").alias("size"))
    shared = found.groupBy("doc_id", "kept").agg(F.sum("n_words").alias("shared"))
    both = shared.join(sizes, "doc_id").join(sizes.select(F.col("doc_id").alias("kept"), F.col("size").alias("kept_size")), "kept")
    return both.where(F.col("shared") >= COPY_SHARE * (F.col("size") + F.col("kept_size") - F.col("shared"))).select("doc_id")


def drop_repeated_lines(docs: DataFrame, keep_copies: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with recurring lines dropped.

    A line goes when its template occurs in at least two documents, except in
    the first of them, so that what a group of documents shares stays once.
    Lines that differ in words need more in common: facts told in the same form,
    such as the capitals of several countries, all stay.  With ``keep_copies``,
    near copies of a whole document stay as they are, for a search for
    near-duplicates to find; else little would be left of them to find.
    Adds ``n_lines`` and ``n_dropped``; a column of that name is replaced.

    A null text stays null and an empty one empty.  Rows without a doc_id are
    kept as they are.  Rows repeating a doc_id are one document: lines they
    share don't count as recurring.  Lines under three words stay.  Lines made
    mostly of numbers recur only when their whole text does.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    lines = staged(_lines(texts, "mark", "line", "leaf", "n_words"), "lines")
    lines = lines.where(F.col("n_words") >= LEAST_WORDS)
    first = F.min(F.struct("doc_id", "place"))
    kinds = lines.groupBy("leaf", "line").agg(first.alias("first"), F.max("doc_id").alias("last"))
    kinds = staged(kinds, "line-kinds")

    leaves = kinds.groupBy("leaf").agg(F.count("*").alias("kinds")).where("kinds > 1")
    varied = staged(kinds.join(leaves, "leaf").select("leaf", "line", "kinds", "first.*"), "varied-lines")
    words = (
        _lines(texts.join(broadcast_bounded(varied.select("doc_id").distinct()), "doc_id", "left_semi"), "line", "words")
        .join(broadcast_bounded(varied), ["doc_id", "place", "line"])
        .dropDuplicates(["leaf", "line"])
        .select("leaf", "line", "kinds", F.posexplode_outer("words").alias("at", "word"))
    )
    words = staged(words, "line-words")
    shared = words.groupBy("leaf", "at", "word").agg(F.count("*").alias("n"), F.max("kinds").alias("kinds"))
    shared = shared.where((F.col("n") > 1) & (F.col("n") >= LEAST_SHARE * F.col("kinds")) & F.col("word").rlike(_WORD))
    constant = words.join(shared.select("leaf", "at", "word", F.lit(True).alias("constant")), ["leaf", "at", "word"], "left")
    templates = (
        constant.groupBy("leaf", "line")
        .agg(
            F.count("constant").alias("constant"),
            F.count("*").alias("words"),
            F.bit_xor(F.when(F.col("constant"), F.xxhash64("at", "word"))).alias("template"),
        )
        .where(F.col("constant") >= LEAST_FIXED * F.col("words"))
        .select("leaf", "line", "template")
    )

    named = kinds.join(templates, ["leaf", "line"], "left").withColumn("template", F.coalesce("template", "line"))
    recurring = named.groupBy("leaf", "template").agg(
        F.min("first").alias("kept"),
        F.max("last").alias("last"),
        (F.max(F.col("first.doc_id") < F.col("last")) | (F.count("*") >= LEAST_VARIANTS)).alias("recurs"),
    )
    recurring = recurring.where("recurs AND kept.doc_id < last")
    kept_in = named.join(recurring.drop("last"), ["leaf", "template"]).select("leaf", "line", F.col("kept.doc_id").alias("kept"))
    found = lines.join(kept_in, ["leaf", "line"]).where("doc_id <> kept")
    if keep_copies:
        found = staged(found, "found-lines")
        found = found.join(_in_copies(found, lines), "doc_id", "left_anti")
    dropped = found.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set(F.xxhash64("place", "mark")).alias("__dropped"))
    other = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    # With a bounded number of changed documents no text leaves the task that reads it.
    dropped = broadcast_bounded(staged(dropped, "dropped-lines"))
    joined = docs.withColumn("text", F.col("text").cast("string")).join(dropped, F.col("doc_id").cast("long") == F.col("__id"), "left")
    joined = joined.withColumn("__lines", F.when(F.col("__dropped").isNotNull(), F.split("text", "\n")))
    kept = F.expr("filter(__lines, (line, i) -> NOT array_contains(__dropped, xxhash64(i, xxhash64(line))))")
    return (
        joined.withColumn("__kept", kept)
        .withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)))
        .withColumn("n_dropped", F.coalesce(F.size("__lines") - F.size("__kept"), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join("__kept", "\n"), "text"))
        .select(*[c for c in docs.columns if c in other or c == "text"], "n_lines", "n_dropped")
    )
