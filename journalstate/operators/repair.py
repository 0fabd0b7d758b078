"""Repairs of the wide table: keys with stray blanks and damaged journals."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.functions.entries import entry_time
from journalstate.functions.values import is_populated, trim_blanks
from journalstate.rules import WAYBILL_FAMILIES, StatusRules

JOURNALS = ("PDJ", "SRJ")


def shared_keys(waybills: DataFrame, rules: StatusRules) -> DataFrame:
    """The rows stored under a key that has blanks around it, or under that key without them.

    Adds their ``clean`` key.  Stored keys are unique, so rows can only share a
    clean key if one of them has blanks; all other rows stay out of the search.
    """
    clean = waybills.withColumn("clean", trim_blanks(F.col(rules.key)))
    padded = clean.where(F.col("clean") != F.col(rules.key)).select("clean").distinct()
    return clean.join(padded, "clean", "left_semi")


def merge_same_waybill(rows: DataFrame, rules: StatusRules, journals=JOURNALS) -> DataFrame:
    """One row per ``clean`` key, merged from the rows stored under it.

    The row stored under the clean key comes first, then the others by key.
    Each family takes its first value that isn't missing; status and time come
    from the same row.  Journals also take up the entries that only later rows
    hold, each once, so no scan is lost.  Nothing but the merged journal itself
    is ever gathered in one place.
    """
    key, status, status_time = rules.key, rules.status, rules.status_time
    ranked = rows.withColumn("rank", F.struct((F.col("clean") != F.col(key)).alias("padded"), F.col(key).alias("stored")))

    def first(value: Column, qualifies: Column) -> Column:
        """The value of the first row that qualifies, or of the first row at all."""
        entry = F.struct(F.col("rank"), value.alias("value"))
        return F.coalesce(F.min(F.when(qualifies, entry)), F.min(entry))

    pair = first(F.struct(status, status_time), is_populated(F.col(status), rules))["value"]
    single = [f for f in WAYBILL_FAMILIES if f not in (status, status_time)]
    merged = ranked.groupBy("clean").agg(
        F.count("*").alias("merged_rows"),
        pair[status].alias(status),
        pair[status_time].alias(status_time),
        *[first(F.col(f), is_populated(F.col(f), rules)).alias(f) for f in single],
    )
    journal_of = {f: F.when(is_populated(F.col(f), rules), F.col(f)) for f in journals}
    held = F.array(*[F.struct(F.lit(f).alias("family"), journal_of[f].alias("journal")) for f in journals])
    scans = (
        ranked.select("clean", "rank", F.inline(held))
        .select("clean", "rank", "family", F.posexplode(F.split("journal", r"\|", -1)).alias("place", "entry"))
        .groupBy("clean", "family", "entry")
        .agg(F.min(F.struct("rank", "place")).alias("at"))
    )
    opened_by = F.array(*[F.struct(F.lit(f).alias("family"), F.col(f)["rank"].alias("opening")) for f in journals])
    opening = merged.select("clean", F.inline(opened_by))
    later = scans.where("entry <> ''").join(opening, ["clean", "family"]).where("at.rank <> opening")

    def in_order(family: str) -> Column:
        mine = F.collect_list(F.when(F.col("family") == family, F.struct("at", "entry")))
        return F.array_join(F.transform(F.array_sort(mine), lambda e: e["entry"]), "|")

    added = later.groupBy("clean").agg(*[in_order(f).alias(f"added_{f}") for f in journals])
    joined = merged.join(added, "clean", "left")

    def journal(f: str) -> Column:
        more = F.col(f"added_{f}")
        return F.when(more != "", F.concat(F.col(f)["value"], F.lit("|"), more)).otherwise(F.col(f)["value"])

    values = {status: F.col(status), status_time: F.col(status_time)}
    values |= {f: journal(f) if f in journals else F.col(f)["value"] for f in single}
    return joined.select(F.col("clean").alias(key), "merged_rows", *[values[f].alias(f) for f in WAYBILL_FAMILIES])


def repaired_journal(journal: Column, codes: list[str], rules: StatusRules) -> Column:
    """A journal with mended times and codes, each entry once, in time order.

    ``T`` or ``_`` between date and time becomes a space where that makes a
    real time, and a known code in lower case its stored form, followed by the
    delimiter that ends it.  Entries without a real time come first in their
    old order.
    """
    known = F.array(*[F.lit(c) for c in codes])

    def with_time(e: Column) -> Column:
        spaced = F.overlay(e, F.lit(" "), F.lit(11), F.lit(1))
        return F.when(F.substring(e, 11, 1).isin("T", "_") & entry_time(spaced).isNotNull(), spaced).otherwise(e)

    def with_code(e: Column) -> Column:
        fields = F.split(e, rules.field_delimiter, -1)
        held = F.get(fields, 1)
        code = F.translate(held, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        rest = F.when(F.size(fields) > 2, F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0)))).otherwise(F.array(F.lit("")))
        whole = F.concat(F.array(F.get(fields, 0), code), rest)
        damaged = (held != code) | (F.size(fields) == 2)
        return F.when(damaged & F.array_contains(known, code), F.array_join(whole, rules.field_delimiter)).otherwise(e)

    # Two passes, as each use of an entry while its code is mended would otherwise mend its time again.
    mended = F.transform(F.transform(F.split(journal, r"\|", -1), with_time), with_code)
    pieces = F.array_distinct(F.filter(mended, lambda e: e != ""))
    placed = F.transform(pieces, lambda e, i: F.struct(entry_time(e).alias("at"), i.alias("place"), e.alias("entry")))
    return F.array_join(F.transform(F.sort_array(placed), lambda x: x["entry"]), rules.entry_delimiter)


def repair_journals(waybills: DataFrame, codes: list[str], rules: StatusRules, journals=JOURNALS) -> DataFrame:
    """The table with each journal repaired; NULL journals stay NULL."""
    return waybills.withColumns({j: repaired_journal(F.col(j), codes, rules) for j in journals})


def rows_to_repair(waybills: DataFrame, codes: list[str], rules: StatusRules, journals=JOURNALS) -> DataFrame:
    """Key and stored journals of the rows that ``repair_journals`` changes."""
    changed = [~repaired_journal(F.col(j), codes, rules).eqNullSafe(F.col(j)) for j in journals]
    return waybills.where(reduce(or_, changed)).select(rules.key, *journals)
