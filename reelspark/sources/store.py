"""Tables updated in place: numbered versions, and tables that file drops or streams are added to.

Each merge writes a new version folder, a file naming the fingerprint of
what was applied, and then its ``_COMPLETE`` marker.  Readers take the newest complete
version, so a merge stopped midway leaves the previous version current, and
re-applying an input whose fingerprint is already recorded writes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.sources.snapshot import MARKER, _fs, complete_attempt, path_exists, write_marker

APPLIED = "_APPLIED_"


def file_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


class VersionedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def current(self) -> str | None:
        """Folder of the newest complete version, or None."""
        return complete_attempt(self.spark, self.location)

    def read(self) -> DataFrame | None:
        version = self.current()
        return None if version is None else self.spark.read.parquet(f"{version}/data")

    def applied(self, fingerprint: str) -> bool:
        """Whether this or an earlier version has applied ``fingerprint``."""
        version = self.current()
        return version is not None and path_exists(self.spark, f"{version}/{APPLIED}{fingerprint}")

    def commit(self, df: DataFrame, fingerprint: str) -> DataFrame:
        """Write ``df`` as the next version, mark it complete, and return it read back.

        The new version also records all that earlier ones had applied."""
        before = self.current()
        version = f"{self.location}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{version}/data")
        marks = {f"{APPLIED}{fingerprint}"}
        if before is not None:
            marks |= {name for name in file_names(self.spark, before) if name.startswith(APPLIED)}
        for mark in sorted(marks):
            fs, jpath = _fs(self.spark, f"{version}/{mark}")
            fs.create(jpath, True).close()
        write_marker(self.spark, version, fingerprint)
        return self.spark.read.parquet(f"{version}/data")


class DropTable:
    """Rows of file drops, each added once in a folder of its own; ``drop`` numbers them by arrival.

    Earlier drops are never rewritten.  A folder counts from its ``_COMPLETE`` marker on, so
    a drop whose writing was stopped is written again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def drops(self) -> dict[str, str]:
        """Folder of each drop by fingerprint, in order of arrival."""
        found: dict[str, str] = {}
        if path_exists(self.spark, self.location):
            for name in sorted(file_names(self.spark, self.location)):
                if path_exists(self.spark, f"{self.location}/{name}/{MARKER}"):
                    found.setdefault(name.split("-")[1], name)
        return found

    def add(self, rows: DataFrame, fingerprint: str) -> DataFrame:
        """Write ``rows`` unless this drop is there already, and return the rows of all drops."""
        drops = self.drops()
        if fingerprint not in drops:
            number = 1 + max((int(name.split("-")[0]) for name in drops.values()), default=0)
            name = f"{number:08d}-{fingerprint}-{uuid.uuid4().hex[:8]}"
            rows.withColumn("drop", F.lit(number)).write.parquet(f"{self.location}/{name}/data")
            write_marker(self.spark, f"{self.location}/{name}")
            drops[fingerprint] = name
        return self.spark.read.parquet(*[f"{self.location}/{name}/data" for name in drops.values()])


class BatchTable:
    """A table that a stream appends to, one folder for each micro-batch.

    A replayed batch replaces its own folder.  ``compact`` folds all batches into
    a base version, which records the last one it contains; from then on only
    later folders are read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.batches_at = f"{location.rstrip('/')}/batches"
        self.base = VersionedTable(spark, f"{location.rstrip('/')}/base")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.batches_at}/{batch_id}")

    def through(self) -> int:
        """Last batch folded into the base (-1 when none)."""
        version = self.base.current()
        if version is None:
            return -1
        mark = f"{APPLIED}through-"
        return max((int(name.removeprefix(mark)) for name in file_names(self.spark, version)
                    if name.startswith(mark)), default=-1)

    def batches(self) -> list[int]:
        """Batches that the base does not contain yet."""
        if not path_exists(self.spark, self.batches_at):
            return []
        through = self.through()
        return sorted(b for b in map(int, file_names(self.spark, self.batches_at)) if b > through)

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of the batches before one; None if nothing has been written."""
        base = self.base.read()
        later = [f"{self.batches_at}/{b}" for b in self.batches() if before is None or b < before]
        if not later:
            return base
        rows = self.spark.read.parquet(*later)
        return rows if base is None else base.unionByName(rows)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``merge`` of all rows as the new base."""
        batches = self.batches()
        if batches:
            self.base.commit(merge(self.read()), f"through-{batches[-1]}")
