"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import functools
import hashlib
import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "reelspark.warehouse"

#: Folders whose code builds rating tables.
CODE_FOLDERS = {".", "functions", "operators", "plans", "sources", "streaming"}


def build_session(master: str = "local[*]", app_name: str = "reelspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE is on so that shuffle partitions coalesce at run time and skewed
    sort-merge joins are split; the session time zone is UTC because all
    rating times are UTC epoch seconds.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when none is configured: jobs that cut lineage or keep tables need
    a folder every executor can reach, and a machine-local default would
    break on a cluster.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``reelspark.warehouse`` or the checkpoint folder."""
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/reelspark-tables"


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of the source behind the rating tables, so those written by other code are never reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        if os.path.relpath(folder, root).split(os.sep)[0] not in CODE_FOLDERS:
            continue
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8"))
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def input_digest(*paths: str) -> str:
    """Short stable digest of input locations, to keep tables of different inputs apart.

    It does not depend on the code: merged tables and stream progress outlive an upgrade."""
    text = "\n".join(os.path.abspath(p) if "://" not in p else p for p in paths)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Stable location of a named table built from the given inputs."""
    return f"{warehouse_dir(spark)}/{name}/{input_digest(*inputs)}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job, never shared with another run."""
    return f"{warehouse_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
