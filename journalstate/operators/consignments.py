"""Waybills that link to each other, as consignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.values import first_field, is_populated
from journalstate.operators.common import join_lookup
from journalstate.operators.components import connected_components
from journalstate.operators.status import derive_status
from journalstate.rules import StatusRules
from journalstate.sources.storage import staged


def waybill_links(waybills: DataFrame, rules: StatusRules, link: str = "ALK") -> DataFrame:
    """(a, b): each waybill and the existing one that its link record names.

    Numbers that the table lacks link nothing.  A number that very many
    waybills name is looked up once.
    """
    named = waybills.where(is_populated(F.col(link), rules)).select(
        F.col(rules.key).alias("a"), first_field(F.col(link), rules).alias("b")
    )
    targets = named.groupBy("b").agg(F.count("*").alias("n"))
    existing = targets.join(waybills.select(F.col(rules.key).alias("b")), "b", "left_semi")
    return join_lookup(named, existing, "b", "n").select("a", "b")


def consignment_status(waybills: DataFrame, rules: StatusRules, clock: Clock) -> DataFrame:
    """One row per consignment with its waybills, how many are closed and open, and whether all are closed.

    A consignment is all waybills connected by links, directly or through
    others, and is named by its smallest key; a waybill without links is one of
    its own.  Circles, self-links and the direction of links don't matter.
    """
    member = connected_components(waybill_links(waybills, rules)).withColumnRenamed("node", rules.key)
    statuses = derive_status(waybills, rules, clock)
    status = F.col(rules.status)
    counted = (
        statuses.join(staged(member, "consignment-members"), rules.key, "left")
        .groupBy(F.coalesce("component", rules.key).alias("consignment"))
        .agg(
            F.count("*").alias("waybills"),
            F.count_if(status.isin(*rules.closure_codes)).alias("closed"),
            F.count_if(status == rules.open_status).alias("open"),
        )
    )
    return counted.withColumn("complete", F.col("closed") == F.col("waybills"))
