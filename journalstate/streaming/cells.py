"""Keep views of the keyed table current from a stream of raw cells.

The cell export is read as a file stream and every micro-batch is reduced
on its own: per row key and family, the greatest (source, version, value)
of the batch's cells.  Parquet tables cannot be updated in place, so each
reduced batch is written as one more file set of a change log, recorded
under its batch id once committed.  The current view is the base table
merged with every recorded change by the same greatest-version rule, which
makes it independent of batch splits and arrival order: a late older cell
never replaces a newer one and exact repeats change nothing.

The stream itself keeps no state store.  Per-key state would hold the
newest value of every family of every key the stream has touched, which
for a large table is the table itself; the change log already holds that
information on shared storage.  Handlers that need a key's current row
merge the base row, the log's earlier batches and the batch at hand.
Progress lives in the stream's checkpoint (offsets only) and in the log's
records: a restarted stream resumes from its last committed offsets, and a
replayed batch that is already recorded is skipped, so no cell's effect is
lost or applied twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from journalstate.functions.clock import Clock
from journalstate.functions.values import is_populated
from journalstate.operators.cells import cell_versions, is_counted, row_versions
from journalstate.operators.keys import key_filter
from journalstate.operators.merge import BASE, CHANGE, merge_versions
from journalstate.operators.status import derive_both, status_counts
from journalstate.plans.layout import write_keyed_table
from journalstate.rules import COPY_FAMILIES, WAYBILL_FAMILIES, StatusRules
from journalstate.sources.storage import attempt_location, read_or_record_manifest, read_progress, record_progress
from journalstate.sources.tables import CELL_SCHEMA

# Batches after which the change log is folded into one table, so that a batch
# never reads more than this many earlier ones.
FOLD_EVERY = 20


def cell_stream(spark: SparkSession, location: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw cell export read as a stream of files.

    A batch takes all files that have arrived, or ``files_per_trigger`` of them.

    A stream watches a folder; an export that is a single local file is
    watched through its folder with a filter on its name.
    """
    reader = spark.readStream.schema(CELL_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = location[len("file:"):] if location.startswith("file:") else location
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def newest_cells(cells: DataFrame, families, rules: StatusRules, counted_only: bool, populated_only: bool = False) -> DataFrame:
    """Per key, the greatest (source, version, value) of the given cells per family.

    Applied to each micro-batch; partial aggregation collapses a hot key's
    cells in every task before the shuffle.
    """
    kept = cells.where(is_counted(families, rules)) if counted_only else cells
    sparse = cell_versions(kept, families, rules, source=CHANGE)
    if populated_only:
        sparse = sparse.select(
            rules.key, *[F.when(is_populated(F.col(f)["value"], rules), F.col(f)).alias(f) for f in families]
        )
    return sparse.groupBy(rules.key).agg(*[F.max(f).alias(f) for f in families])


class ChangeLog:
    """Committed micro-batch outputs of one streaming run, recorded by batch id.

    One stream writes a log; its records are read once when the log is
    opened and kept current as batches are appended.  A fold writes the
    log's start and every recorded batch as one keyed table of versions;
    later reads start from the newest fold and take only the batches after
    it, so a long-running stream's merge reads one table and recent batches.
    """

    def __init__(self, spark: SparkSession, run: str):
        self.spark = spark
        self.run = run
        self._done = read_progress(spark, run)

    def is_recorded(self, batch_id: int) -> bool:
        return f"batch-{batch_id}" in self._done

    def _batch_ids(self) -> list[int]:
        return [int(k[len("batch-"):]) for k in self._done if k.startswith("batch-")]

    def folded(self) -> tuple[int, str] | None:
        """The newest fold: (id of the last batch it holds, its location), or None."""
        folds = [json.loads(v) for k, v in self._done.items() if k.startswith("fold-")]
        if not folds:
            return None
        newest = max(folds, key=lambda d: d["through"])
        return newest["through"], newest["path"]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows unless that batch is already recorded."""
        if self.is_recorded(batch_id):
            return
        path = attempt_location(self.run, f"batch-{batch_id}")
        df.write.mode("errorifexists").parquet(path)
        record_progress(self.spark, self.run, f"batch-{batch_id}", {"path": path})
        self._done[f"batch-{batch_id}"] = json.dumps({"path": path})

    def read_batch(self, batch_id: int, schema) -> DataFrame:
        """One recorded batch."""
        return self.spark.read.schema(schema).parquet(json.loads(self._done[f"batch-{batch_id}"])["path"])

    def read(self, schema, before: int | None = None) -> DataFrame:
        """The recorded batches after the newest fold, or only those with an id below ``before``."""
        fold = self.folded()
        after = fold[0] if fold else -1
        paths = [
            json.loads(self._done[f"batch-{i}"])["path"]
            for i in sorted(self._batch_ids())
            if i > after and (before is None or i < before)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def rows(self, schema, before: int | None = None) -> DataFrame:
        """The newest fold together with the batches after it (only those with an id below ``before``)."""
        later = self.read(schema, before)
        fold = self.folded()
        if fold is None:
            return later
        return self.spark.read.schema(schema).parquet(fold[1]).select(*later.columns).unionByName(later)

    def base_versions(self, schema, start: DataFrame | None) -> DataFrame | None:
        """What the recorded batches after the newest fold apply to: that fold, else ``start``.

        ``start`` is in the version shape of ``cell_versions`` (or None for a
        log that starts from nothing).
        """
        fold = self.folded()
        if fold is None:
            return start
        return self.spark.read.schema(schema).parquet(fold[1]).select(*schema.fieldNames())

    def fold(self, start: DataFrame | None, schema, families, rules: StatusRules) -> DataFrame | None:
        """Fold ``start`` and every recorded batch into one keyed table of versions.

        Each family keeps its greatest (source, version, value), so a cell
        that arrives after the fold still loses to a newer folded one.  The
        fold is recorded with the last batch it holds; folding again with no
        new batch returns the existing fold.  Run it while no stream writes
        to the log, or from the stream's own batch handler.
        """
        through = max(self._batch_ids(), default=-1)
        fold = self.folded()
        if through < 0 or (fold is not None and fold[0] >= through):
            return self.base_versions(schema, start)
        merged = merge_versions(
            self.base_versions(schema, start), self.read(schema), families, rules, unique_changes=False, keep_versions=True
        )
        self.replace(through, lambda path: write_keyed_table(merged, path, rules.key, check_keys=False))
        return self.base_versions(schema, start)

    def replace(self, through: int, write: Callable[[str], None]) -> None:
        """Have ``write`` store what all batches up to ``through`` amount to; later reads start from there."""
        path = attempt_location(self.run, f"fold-{through}")
        write(path)
        detail = {"path": path, "through": through}
        record_progress(self.spark, self.run, f"fold-{through}", detail)
        self._done[f"fold-{through}"] = json.dumps(detail)


def run_to_end(cells: DataFrame, run: str, handler) -> None:
    """Run the stream over everything available now, then stop.

    ``handler(batch, batch_id)`` receives each micro-batch of raw cells.
    """
    query = (
        cells.writeStream.outputMode("append")
        .option("checkpointLocation", f"{run}/_stream_checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_cells_to_wide(spark: SparkSession, cells_location: str, run: str, rules: StatusRules, files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream into the wide table of the newest live cell per family; return that table.

    Every decoded key gets a row, NULL for families without a live cell.  The
    run's batches are folded into one keyed table, which the next run continues.
    """
    families = WAYBILL_FAMILIES
    stream = cell_stream(spark, cells_location, files_per_trigger)
    log = ChangeLog(spark, run)
    run_to_end(stream, run, lambda df, batch_id: log.append(batch_id, newest_cells(df, families, rules, counted_only=False)))
    return fold_cells_to_wide(spark, run, rules)


def fold_cells_to_wide(spark: SparkSession, run: str, rules: StatusRules) -> DataFrame:
    """Fold the change log of ``stream_cells_to_wide`` under ``run``; return the wide rows of the fold.

    The fold is a keyed table of versions written under the run folder;
    later runs of the stream under the same folder merge only newer batches
    into it.
    """
    families = WAYBILL_FAMILIES
    schema = newest_cells(spark.createDataFrame([], CELL_SCHEMA), families, rules, counted_only=False).schema
    folded = ChangeLog(spark, run).fold(None, schema, families, rules)
    if folded is None:
        folded = spark.createDataFrame([], schema)
    return _values(folded, families, rules)


def _values(versions: DataFrame, families, rules: StatusRules) -> DataFrame:
    return versions.select(rules.key, *[F.col(f)["value"].alias(f) for f in families])


def _newest_populated(cells: DataFrame, families, rules: StatusRules) -> DataFrame:
    newest = newest_cells(cells, families, rules, counted_only=True, populated_only=True)
    return newest.where(F.greatest(*[F.col(f).isNotNull() for f in families]))


def stream_copy_families(
    spark: SparkSession, cells_location: str, target: DataFrame, run: str, rules: StatusRules, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream of copy cells into the copy table; write and return the merged copy table.

    Each family takes the newest populated live cell that has arrived, else
    the target's starting value.
    """
    families = COPY_FAMILIES
    stream = cell_stream(spark, cells_location, files_per_trigger)
    schema = _newest_populated(stream, families, rules).schema
    log = ChangeLog(spark, run)
    run_to_end(stream, run, lambda df, batch_id: log.append(batch_id, _newest_populated(df, families, rules)))
    start = row_versions(target.select(rules.key, *families), families, rules, source=BASE)
    return _values(log.fold(start, schema, families, rules), families, rules)


def _current_rows(base: DataFrame, changes: DataFrame, touched, rules: StatusRules) -> DataFrame:
    """Merged current rows of the touched keys: base versions overlaid with changes.

    ``touched`` is a ``key_filter`` of the batch's keys: a batch touching few
    keys reads the base through a pushed key list, so a key-sorted base is
    read only where those keys lie.
    """
    return merge_versions(touched(base), touched(changes), WAYBILL_FAMILIES, rules, unique_changes=False)


def _keep_clock(spark: SparkSession, run: str, clock: Clock) -> None:
    """Record the run's clock at its first start and refuse another one later."""
    as_of = clock.as_of.isoformat(sep=" ")
    if read_or_record_manifest(spark, run, {"as_of": as_of})["as_of"] != as_of:
        raise ValueError("a restarted stream must keep the clock of its first start")


def _refuse_folded(log: ChangeLog, batch_id: int) -> None:
    """A batch being handled again must not already sit inside a fold.

    Its state before the batch could not be read back from such a fold, so
    the run stops instead of computing a wrong result.
    """
    fold = log.folded()
    if fold is not None and batch_id <= fold[0]:
        raise RuntimeError(f"batch {batch_id} is inside the fold through batch {fold[0]} but was not completed")


def stream_status_counts(
    spark: SparkSession,
    cells_location: str,
    waybills: DataFrame,
    run: str,
    rules: StatusRules,
    clock: Clock,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream and return per-status counts of the merged table.

    Counts are kept by deltas: each batch subtracts the touched keys' status
    before the batch and adds their status after it, so a batch's status
    work is in proportion to the keys it touches, not to the table.  The
    state before a batch is read from the log's earlier batches only, so a
    batch replayed after a stop computes the same delta.
    """
    families = WAYBILL_FAMILIES
    _keep_clock(spark, run, clock)
    stream = cell_stream(spark, cells_location, files_per_trigger)
    schema = newest_cells(stream, families, rules, counted_only=True).schema
    changes_log = ChangeLog(spark, f"{run}/changes")
    deltas_log = ChangeLog(spark, f"{run}/deltas")
    start_versions = row_versions(waybills, families, rules, source=BASE)

    def handle(cells: DataFrame, batch_id: int) -> None:
        if deltas_log.is_recorded(batch_id):
            return
        _refuse_folded(changes_log, batch_id)
        changes_log.append(batch_id, newest_cells(cells, families, rules, counted_only=True))
        batch = changes_log.read_batch(batch_id, schema)
        earlier = changes_log.rows(schema, before=batch_id)
        touched = key_filter(batch, rules)
        before = _current_rows(start_versions, earlier, touched, rules)
        after = _current_rows(start_versions, earlier.unionByName(batch), touched, rules)
        minus = derive_both(before, rules, clock).select(F.col("new_DLS").alias(rules.status), F.lit(-1).alias("d"))
        plus = derive_both(after, rules, clock).select(F.col("new_DLS").alias(rules.status), F.lit(1).alias("d"))
        delta = minus.unionByName(plus).groupBy(rules.status).agg(F.sum("d").cast("bigint").alias("waybills"))
        deltas_log.append(batch_id, delta)
        if (batch_id + 1) % FOLD_EVERY == 0:
            # Only the changes are folded together; the table they apply to is not rewritten.
            changes_log.fold(None, schema, families, rules)

    run_to_end(stream, run, handle)
    start = status_counts(waybills, rules, clock)
    deltas = deltas_log.read(start.schema)
    return (
        start.unionByName(deltas)
        .groupBy(rules.status)
        .agg(F.sum("waybills").cast("bigint").alias("waybills"))
        .where(F.col("waybills") != 0)
    )


def stream_refresh_touched_keys(
    spark: SparkSession,
    cells_location: str,
    waybills: DataFrame,
    run: str,
    rules: StatusRules,
    clock: Clock,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream; each batch refreshes the keys it touched against their merged row.

    The merged row is the base row with the log's earlier batches and the
    batch's own cells applied.  Returns the latest refreshed (PK, DLS, DTS)
    of every touched key, the family updates that the batches wrote.
    """
    families = WAYBILL_FAMILIES
    _keep_clock(spark, run, clock)
    stream = cell_stream(spark, cells_location, files_per_trigger)
    schema = newest_cells(stream, families, rules, counted_only=True).schema
    changes_log = ChangeLog(spark, f"{run}/changes")
    updates_log = ChangeLog(spark, f"{run}/updates")
    start_versions = row_versions(waybills, families, rules, source=BASE)

    def handle(cells: DataFrame, batch_id: int) -> None:
        if updates_log.is_recorded(batch_id):
            return
        _refuse_folded(changes_log, batch_id)
        changes_log.append(batch_id, newest_cells(cells, families, rules, counted_only=True))
        batch = changes_log.read_batch(batch_id, schema)
        earlier = changes_log.rows(schema, before=batch_id)
        merged = _current_rows(start_versions, earlier.unionByName(batch), key_filter(batch, rules), rules)
        refreshed = derive_both(merged, rules, clock).select(
            rules.key,
            F.col("new_DLS").alias(rules.status),
            F.col("new_DTS").alias(rules.status_time),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        updates_log.append(batch_id, refreshed)
        if (batch_id + 1) % FOLD_EVERY == 0:
            # Only the changes are folded together; the table they apply to is not rewritten.
            changes_log.fold(None, schema, families, rules)

    run_to_end(stream, run, handle)
    schema = "PK string, DLS string, DTS string, batch_id bigint"
    updates = updates_log.read(schema)
    latest = updates.groupBy(rules.key).agg(F.max_by(F.struct(rules.status, rules.status_time), "batch_id").alias("u"))
    return latest.select(rules.key, F.col("u")[rules.status].alias(rules.status), F.col("u")[rules.status_time].alias(rules.status_time))
