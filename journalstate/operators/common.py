"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from journalstate.sources.storage import new_location, staged

# Largest side that is ever broadcast: a configuration-sized table or a
# list of requested keys.  Anything larger joins by shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Keys whose rows a join takes out of the shuffle.  Every other key then holds
# less than one row in this many.
HEAVY_KEYS = 1_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, weight: str) -> DataFrame:
    """``rows`` inner-joined with ``lookup`` (one row per key), safe for keys that hold many rows.

    ``weight`` is the lookup's column with the number of ``rows`` per key.  The
    heaviest ``HEAVY_KEYS`` keys are broadcast, which their number bounds, so
    their rows stay in the tasks that hold them; the other keys join by
    shuffle.  The weight is left out of the result.
    """
    heaviest = F.broadcast(lookup.orderBy(F.col(weight).desc(), key).limit(HEAVY_KEYS))
    rest = rows.join(heaviest.select(key), key, "left_anti").join(lookup, key)
    return rows.join(heaviest, key).unionByName(rest).drop(weight)


def unpivot_columns(df: DataFrame, key: str | list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Long form of ``columns``: one row per input row and column."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.unpivot(keys, list(columns), name, value)


def ordered_lag(
    df: DataFrame, key: str, order: list[str], value: str, out: str, partitions: int, dedupe: bool = False
) -> DataFrame:
    """``lag(value)`` over rows of the same ``key`` in ``order``, safe for hot keys.

    A plain window partitioned by key puts every row of a key in one task.
    Here rows are range-partitioned on (key, order...), which splits a hot
    key over several partitions (slices); the lag runs inside each
    (key, slice).  The first row of a key in a slice takes the value of the
    last row of the nearest earlier non-empty slice when that row has the
    same key: range partitioning keeps a key's slices contiguous, so that is
    the key's previous row.  Those last rows are one per slice, so the
    table carrying them has at most ``partitions`` rows and is broadcast on
    that bound; the rows themselves are shuffled twice (the range exchange
    and the window's), never joined back.

    A slice is the partition a row landed in, so the sliced rows are written
    to the work folder once and both branches read the same slices back,
    however Spark plans or repeats the shuffle.

    With ``dedupe``, rows repeating (key, order...) are dropped inside the
    range partitions, which the aggregation reuses without another shuffle;
    which row of a repeat survives is arbitrary unless ``value`` is in
    ``order``.
    """
    from pyspark.sql import Window

    ranged = df.repartitionByRange(partitions, key, *order)
    if dedupe:
        ranged = ranged.dropDuplicates([key, *order])
    sliced = ranged.withColumn("__slice", F.spark_partition_id())
    location = new_location(df.sparkSession, "key-slices")
    sliced.write.parquet(location)
    sliced = df.sparkSession.read.schema(sliced.schema).parquet(location)
    inside = Window.partitionBy(key, "__slice").orderBy(*order)
    lagged = sliced.withColumn(out, F.lag(value).over(inside)).withColumn(
        "__first", F.row_number().over(inside) == 1
    )
    last = sliced.groupBy("__slice").agg(
        F.max(F.struct(F.col(key).alias("__k"), *[F.col(c) for c in order], F.col(value).alias("__v"))).alias("__last")
    )
    carried = last.select("__slice", F.lag("__last").over(Window.orderBy("__slice")).alias("__prev"))
    joined = lagged.join(F.broadcast(carried), "__slice", "left")
    from_previous_slice = F.when(F.col("__prev.__k").eqNullSafe(F.col(key)), F.col("__prev.__v"))
    return joined.withColumn(out, F.when(F.col("__first"), from_previous_slice).otherwise(F.col(out))).drop(
        "__slice", "__first", "__prev"
    )


def ordered_fill(df: DataFrame, key: str, order: list[str], values: list[str], partitions: int) -> DataFrame:
    """Fill each of ``values`` with the last non-NULL one up to each row of its ``key`` in ``order``.

    Safe for hot keys in the way of ``ordered_lag``: rows are sliced by range
    on (key, order...), the fill runs inside each (key, slice), and a key that
    began in an earlier slice takes up what it held at that slice's end.  Only
    one row per slice is broadcast for that.
    """
    from pyspark.sql import Window

    sliced = staged(
        df.repartitionByRange(partitions, key, *order).withColumn("__slice", F.spark_partition_id()), "key-slices"
    )
    inside = Window.partitionBy(key, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = {v: F.max(F.when(F.col(v).isNotNull(), F.struct(key, *order, v))) for v in values}
    ends = sliced.groupBy("__slice").agg(F.max(key).alias("__key"), *[last[v].alias(v) for v in values])
    so_far = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, 0)
    held = {v: F.when(F.col(v)[key] == F.col("__key"), F.col(v)[v]) for v in values}
    ends = ends.select("__slice", "__key", *[F.last(held[v], ignorenulls=True).over(so_far).alias(v) for v in values])
    carried = ends.select("__slice", F.lag(F.struct("__key", *values)).over(Window.orderBy("__slice")).alias("__before"))
    before = F.when(F.col("__before")["__key"] == F.col(key), F.col("__before"))
    filled = {v: F.coalesce(F.last(v, ignorenulls=True).over(inside), before[v]) for v in values}
    joined = sliced.join(F.broadcast(carried), "__slice", "left")
    return joined.select(*[filled[c].alias(c) if c in filled else c for c in df.columns])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the scan yields fewer partitions.

    A small table stored as one row group is read by a single task; for
    CPU-heavy per-row work (journal searches) a round-robin repartition lets
    every core take part.  Large inputs already come in many partitions and
    pass through untouched, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def keep_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested on ``df``'s computed columns.

    A plain filter on derived columns is pushed below the projections that
    derive them, and Catalyst then inlines those expressions into the filter,
    so every journal search runs twice.  Here the condition becomes a column
    and kept rows are emitted by a generator, which predicate pushdown does
    not cross, so each expression is evaluated once per row.
    """
    fields = [F.col(c) for c in df.columns]
    flagged = df.select(*fields, condition.alias("__keep"))
    kept = F.filter(F.array(F.struct(*fields, F.col("__keep"))), lambda r: r["__keep"])
    return flagged.select(F.inline(kept)).drop("__keep")
