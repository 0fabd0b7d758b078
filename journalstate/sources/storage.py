"""Where jobs keep their outputs, progress and manifests.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir``.  Progress is kept as small JSON tables written by
Spark itself, one committed file per finished unit of work, so it lives on
whatever file system the cluster uses and survives a lost driver.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_PROGRESS_SCHEMA = StructType([StructField("unit", StringType()), StructField("detail", StringType())])


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    A local session without one gets a fresh temporary folder, as tests do;
    a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="journalstate-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/journalstate/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    What follows starts from these files: it neither repeats the work before
    them nor needs it again when an executor is lost.
    """
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _register_buckets(spark: SparkSession, location: str, schema: StructType, key: str, buckets: int) -> str:
    """A passing catalog entry, the only way to tell Spark that files are bucketed; dropping it keeps the files."""
    name = f"journalstate_{uuid.uuid4().hex}"
    where = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{where}'"
    )
    return name


def write_buckets(df: DataFrame, location: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new location in ``buckets`` by key, so that tables written alike join without a shuffle."""
    name = _register_buckets(df.sparkSession, location, df.schema, key, buckets)
    try:
        df.write.insertInto(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE {name}")


def read_buckets(spark: SparkSession, location: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """A table written by ``write_buckets``."""
    name = _register_buckets(spark, location, schema, key, buckets)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def attempt_location(run: str, unit: str) -> str:
    """A fresh folder for one attempt at a unit; the progress record names the one that counts."""
    return f"{run}/data/{unit}-{uuid.uuid4().hex[:12]}"


def read_progress(spark: SparkSession, run: str) -> dict[str, str]:
    """Units recorded as done in a run folder, with their details."""
    try:
        rows = spark.read.schema(_PROGRESS_SCHEMA).json(f"{run}/_progress").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["unit"]: r["detail"] for r in rows}


def record_progress(spark: SparkSession, run: str, unit: str, detail: dict | None = None) -> None:
    """Durably mark ``unit`` as done; each mark is its own committed write."""
    row = [(unit, json.dumps(detail or {}, sort_keys=True))]
    spark.createDataFrame(row, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(f"{run}/_progress")


def read_or_record_manifest(spark: SparkSession, run: str, manifest: dict, done: dict[str, str] | None = None) -> dict:
    """The run's manifest: recorded on the first start, read back on a restart.

    ``done`` is the run's progress if the caller has already read it.  A
    restart with other arguments than the recorded ones is refused.
    """
    done = read_progress(spark, run) if done is None else done
    if "manifest" in done:
        recorded = json.loads(done["manifest"])
        clash = {
            k: (recorded.get(k), v)
            for k, v in manifest.items()
            if k in recorded and recorded[k] != v and k != "as_of"
        }
        if clash:
            raise ValueError(f"restart arguments differ from the recorded run: {clash}")
        return recorded
    record_progress(spark, run, "manifest", manifest)
    return manifest


def assert_new_location(output: str, inputs: list[str]) -> None:
    """Refuse to write over (or inside) a table the job reads."""
    out = output.rstrip("/")
    for location in inputs:
        loc = location.rstrip("/")
        if out == loc or out.startswith(loc + "/") or loc.startswith(out + "/"):
            raise ValueError(f"output {output} overlaps input {location}")
