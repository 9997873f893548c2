"""Layer tables on shared storage: batch writes that can be retried,
immutable snapshots, and file exports.

A job that writes several tables appends each batch under its own
``load_batch=<id>`` partition and then appends the batch id to a small commit
log. Readers keep only committed batches, so a job that dies half-way leaves
nothing visible, and its retry writes a new batch. Rewriting the same batch
partition uses dynamic partition overwrite, so a replay replaces rows instead
of adding them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = "_commits"


def batch_label(now: dt.datetime | None = None) -> str:
    """A colon-free label that sorts by time, unique per call."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


def materialize_table(df: DataFrame, layer_root: str, name: str,
                      fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` of a layer with ``df`` and return it read back,
    so later steps start from the stored table instead of recomputing it."""
    path = f"{layer_root}/{name}"
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def stored_step(df: DataFrame, folder: str) -> DataFrame:
    """One round's result of an iterative job, written under ``folder`` and read back.

    Like a checkpoint this cuts the plan. Besides, Spark then knows the table's real size;
    a checkpoint passes on an estimate, which grows without bound when rounds join their
    results with each other. Joins with the result shuffle both sides: a broadcast collects
    one side at the driver, again in every round.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")


def layer_table_scan(spark: SparkSession, layer_root: str, name: str,
                     fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` of this or another layer."""
    return spark.read.format(fmt).load(f"{layer_root}/{name}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when the table
    has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions (such as writes of different tables) as
    concurrent jobs from a few driver threads; one SparkContext schedules
    them side by side on the cluster. Returns the results in order and
    raises the first error."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def write_partition(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write rows under ``partition_col`` partitions, replacing only the
    partitions present in ``df`` (a replay of a batch replaces it)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def write_batch(df: DataFrame, root: str, table: str, batch: str) -> None:
    """Write one batch of a layer table (uncommitted until ``commit``)."""
    write_partition(df.withColumn("load_batch", F.lit(batch)), f"{root}/{table}", "load_batch")


def commit(spark: SparkSession, root: str, batch: str) -> None:
    """Mark a batch as complete; readers see its rows from now on."""
    log = spark.createDataFrame([(batch,)], "load_batch string")
    log.write.mode("append").parquet(f"{root}/{COMMIT_LOG}")


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/{COMMIT_LOG}", "load_batch string").distinct()


def read_committed(spark: SparkSession, root: str, table: str,
                   schema: T.StructType, keep_batch: bool = False) -> DataFrame:
    """Rows of a layer table from committed batches only, with their
    ``load_batch`` if asked for."""
    full = T.StructType(list(schema.fields) + [T.StructField("load_batch", T.StringType())])
    rows = read_or_empty(spark, f"{root}/{table}", full)
    done = committed_batches(spark, root)
    kept = rows.join(done, "load_batch", "left_semi")
    return kept if keep_batch else kept.drop("load_batch")


def write_table_snapshot(tables: dict[str, DataFrame], root: str) -> str:
    """Keep copies of several tables together as one snapshot and return its label, which
    sorts by time. Readers see all of them or none; earlier snapshots are not touched."""
    label = batch_label()
    for name, df in tables.items():
        write_batch(df, root, name, label)
    commit(next(iter(tables.values())).sparkSession, root, label)
    return label


def read_table_snapshot(spark: SparkSession, root: str, table: str, schema: T.StructType,
                        label: str) -> DataFrame:
    """One table of a snapshot, as it was written."""
    rows = read_committed(spark, root, table, schema, keep_batch=True)
    return rows.where(F.col("load_batch") == label).drop("load_batch")


def write_snapshot(df: DataFrame, root: str, label: str) -> None:
    """Append ``df`` as snapshot ``label`` of every site it holds.

    Snapshots are written as new ``site=/snapshot=`` partitions in append
    mode, so earlier snapshots and other sites are never touched.
    """
    (df.withColumn("snapshot", F.lit(label))
     .write.mode("append").partitionBy("site", "snapshot").parquet(root))


def read_snapshot(spark: SparkSession, root: str, site: str | None = None,
                  label: str | None = None) -> DataFrame:
    """Read snapshots back; filters on site and label prune partitions."""
    df = spark.read.parquet(root)
    if site is not None:
        df = df.where(F.col("site") == site)
    if label is not None:
        df = df.where(F.col("snapshot") == label)
    return df


TEXT_FORMAT_OPTIONS = {
    # Keep microseconds: the text writers default to milliseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Quotes are doubled, line breaks and outer spaces of a text stay, an empty text is
#: written as "" and NULL as nothing.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: On reading, what an absent value is called before it becomes NULL; no text equals it.
CSV_ABSENT = "\x00absent\x00"


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a table as a file set in ``fmt`` and return it read back with
    the table's schema."""
    options = dict(TEXT_FORMAT_OPTIONS) if fmt in ("json", "csv") else {}
    if fmt == "csv":
        options |= CSV_OPTIONS
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    if fmt == "csv":
        options["nullValue"] = CSV_ABSENT
    return df.sparkSession.read.format(fmt).schema(df.schema).options(**options).load(path)
