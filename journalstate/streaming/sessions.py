"""Bursts of changes to a waybill, kept current from a stream of raw cells.

A session is a longest run of one waybill's cells in which each comes less
than ``gap`` after the one before.  A cell counts however late it arrives: it
may start, extend or join sessions that were reported long ago, so no
watermark may drop it.  Each batch therefore joins its cells with the stored
sessions of the same waybills, and writes what changed as rows of -1 (no longer
a session) and +1 (a session now).  The sum of all rows is the current state.

A session is reported once the stream has moved past its end by ``gap``; the
reports are kept in the same form, so a correction takes back the old row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from journalstate.operators.cells import decode_text
from journalstate.operators.history import version_time
from journalstate.sources.storage import read_or_record_manifest
from journalstate.streaming.cells import FOLD_EVERY, ChangeLog, cell_stream, run_to_end

_SESSION = ["PK", "first", "last", "cells"]
_SESSION_SCHEMA = "PK string, first bigint, last bigint, cells bigint, step int"
_SEEN_SCHEMA = "row_key binary, version bigint, one bigint, two bigint"
_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def _fingerprint(cells: DataFrame) -> DataFrame:
    """Each cell with two 64-bit hashes that stand for all of its columns."""
    whole = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in _COLUMNS])
    return cells.withColumns({"one": F.xxhash64(whole), "two": F.xxhash64(F.lit(2), whole)})


def joined_sessions(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions from parts of sessions (PK, first, last, cells) that come less than ``gap_ms`` apart."""
    in_time = Window.partitionBy("PK").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") - F.max("last").over(in_time) >= gap_ms, F.lit(True))
    number = F.count_if("starts").over(Window.partitionBy("PK").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0))
    numbered = parts.withColumn("starts", starts).withColumn("session", number)
    return numbered.groupBy("PK", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("cells").alias("cells")
    ).select(*_SESSION)


def _parts(cells: DataFrame, gap_ms: int) -> DataFrame:
    """Cells reduced to one part of a session per key and stretch of ``gap_ms``.

    Cells within such a stretch always belong together, so a waybill with very
    many cells reaches the window above as a few rows.
    """
    stretch = F.floor(F.col("version") / F.lit(gap_ms))
    return cells.groupBy(decode_text(F.col("row_key")).alias("PK"), stretch.alias("stretch")).agg(
        F.min("version").alias("first"), F.max("version").alias("last"), F.count("*").alias("cells")
    ).select(*_SESSION)


def _summed(log: DataFrame) -> DataFrame:
    return log.groupBy(*_SESSION).agg(F.sum("step").cast("int").alias("step")).where("step <> 0")


def _times(sessions: DataFrame) -> DataFrame:
    started, ended = version_time("first").alias("started_at"), version_time("last").alias("ended_at")
    return sessions.select("PK", started, ended, "cells")


def stream_activity_sessions(
    spark: SparkSession, cells_location: str, run: str, gap: dt.timedelta, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over all cells that have arrived; return every session, also those still open.

    Rows equal in all columns count once.  A restarted run goes on where it
    stopped; a batch that is already recorded is not applied again.
    """
    gap_ms = gap // dt.timedelta(milliseconds=1)
    read_or_record_manifest(spark, run, {"gap_ms": gap_ms})
    seen, sessions, reports = (ChangeLog(spark, f"{run}/{name}") for name in ("seen", "sessions", "reports"))

    def handle(cells: DataFrame, batch_id: int) -> None:
        if reports.is_recorded(batch_id):
            return
        batch = _fingerprint(cells).select("row_key", "version", "one", "two").dropDuplicates(["version", "one", "two"])
        known = seen.rows(_SEEN_SCHEMA, batch_id).drop("row_key")
        seen.append(batch_id, batch.join(known, ["version", "one", "two"], "left_anti").select("row_key", "version", "one", "two"))
        new = _parts(seen.read_batch(batch_id, _SEEN_SCHEMA), gap_ms)

        earlier = sessions.rows(_SESSION_SCHEMA, batch_id)
        touched = _summed(earlier.join(new.select("PK").distinct(), "PK", "left_semi"))
        after = joined_sessions(touched.select(*_SESSION).unionByName(new), gap_ms)
        sessions.append(batch_id, _summed(after.withColumn("step", F.lit(1)).unionByName(touched.withColumn("step", F.lit(-1)))))
        changed = sessions.read_batch(batch_id, _SESSION_SCHEMA)

        moved_from = earlier.agg(F.max("last")).first()[0]
        moved_to = max((t for t in (moved_from, changed.agg(F.max("last")).first()[0]) if t is not None), default=None)
        over = F.col("last") + gap_ms <= F.lit(moved_to)
        was_over = F.coalesce(F.col("last") + gap_ms <= F.lit(moved_from), F.lit(False))
        reports.append(batch_id, _summed(earlier.where(over & ~was_over).unionByName(changed.where(over))))
        if (batch_id + 1) % FOLD_EVERY == 0:
            seen.replace(batch_id, seen.rows(_SEEN_SCHEMA).write.parquet)
            for log in (sessions, reports):
                log.replace(batch_id, _summed(log.rows(_SESSION_SCHEMA)).write.parquet)

    run_to_end(cell_stream(spark, cells_location, files_per_trigger), run, handle)
    return _times(_summed(sessions.rows(_SESSION_SCHEMA)))


def reported_sessions(spark: SparkSession, run: str) -> DataFrame:
    """The sessions under ``run`` that the stream has moved past, with all corrections so far."""
    return _times(_summed(ChangeLog(spark, f"{run}/reports").rows(_SESSION_SCHEMA)))
