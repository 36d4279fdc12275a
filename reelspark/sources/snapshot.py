"""Persisted table snapshots that are reused only when completely written.

A snapshot of one or more tables built from some inputs lives under
``<warehouse>/<name>/<input digest>/``.  Each build writes into a fresh attempt
folder and, only after every table of the attempt is written, a
``_COMPLETE`` marker.  Readers take the newest complete attempt, so a run
stopped after one table or in the middle of a write leaves nothing a later
run trusts; the later run builds a new attempt.  The input digest covers the
inputs' paths, sizes and modification times, so changed inputs rebuild.

All file operations go through the Hadoop FileSystem API of the session, so
the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelspark.session import code_digest, warehouse_dir

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than one file."""
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def write_marker(spark: SparkSession, folder: str, text: str = "") -> None:
    fs, jpath = _fs(spark, folder.rstrip("/") + "/" + MARKER)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of input locations with their total size, file count and modification time."""
    parts = []
    for p in paths:
        fs, jpath = _fs(spark, p)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append(f"{fs.makeQualified(jpath).toString()}|{summary.getLength()}|"
                         f"{summary.getFileCount()}|{status.getModificationTime()}")
        else:
            parts.append(f"{p}|missing")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """Newest attempt folder under ``base`` that carries the completion marker."""
    fs, jbase = _fs(spark, base)
    if not fs.exists(jbase):
        return None
    best = None
    for status in fs.listStatus(jbase):
        if not status.isDirectory():
            continue
        folder = status.getPath().toString()
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/" + MARKER)
        if fs.exists(marker):
            stamp = fs.getFileStatus(marker).getModificationTime()
            if best is None or stamp > best[0]:
                best = (stamp, folder)
    return None if best is None else best[1]


def snapshot_base(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """Snapshots are rebuilt from their inputs, so other code never reuses them."""
    return f"{warehouse_dir(spark)}/{name}/{input_fingerprint(spark, inputs)}-{code_digest()}"


def load_or_build(spark: SparkSession, name: str, inputs: list[str],
                  build: Callable[[], Mapping[str, DataFrame]],
                  tables: list[str], partition_by: Mapping[str, str] | None = None,
                  verify: Callable[[dict[str, DataFrame]], None] | None = None
                  ) -> tuple[dict[str, DataFrame], bool]:
    """Read the tables of the newest complete snapshot, or build, write and mark a new one.

    ``partition_by`` names a column to partition a table's files by, so several
    logical tables can come out of one pass over the data.  ``verify`` runs on
    the written tables before the snapshot is marked complete; raising there
    leaves the attempt unmarked.  Returns the tables (read back from storage)
    and whether they were reused.
    """
    partition_by = dict(partition_by or {})
    base = snapshot_base(spark, name, inputs)
    found = complete_attempt(spark, base)
    if found is not None:
        return {t: spark.read.parquet(f"{found}/{t}") for t in tables}, True
    attempt = f"{base}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    built = build()
    for t in tables:
        writer = built[t].write.mode("errorifexists")
        if t in partition_by:
            writer = writer.partitionBy(partition_by[t])
        writer.parquet(f"{attempt}/{t}")
    written = {t: spark.read.parquet(f"{attempt}/{t}") for t in tables}
    if verify is not None:
        verify(written)
    write_marker(spark, attempt, ",".join(tables))
    return written, False


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet in a fresh run folder of the shared warehouse and read
    it back, cutting the lineage with a single computation (an eager ``checkpoint()``
    computes its plan twice)."""
    from reelspark.session import run_path
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
