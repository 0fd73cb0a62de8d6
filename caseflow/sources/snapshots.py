"""Versioned table snapshots with an all-or-nothing commit marker.

Plain Parquet has no transactions, so a change that touches several tables
(a cascading delete, gifts plus their allocations) is written as a new
version folder holding every table, and only then is a small commit marker
written. Readers resolve the newest committed version, so a job stopped
half-way leaves the previous version in force, and a rerun simply commits a
new, identical version. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """Lexicographically increasing version id (UTC time, then a random suffix)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class SnapshotStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table_path(self, version: str, name: str) -> str:
        return f"{self.base}/versions/{version}/{name}"

    def commit(self, frames: dict[str, DataFrame], info: dict | None = None,
               partition_by: dict[str, list[str]] | None = None) -> str:
        """Write every frame under a new version, then the commit marker. Returns the version."""
        version = new_version()
        for name, df in frames.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(self.table_path(version, name))
        marker = {"version": version, "tables": sorted(frames), **(info or {})}
        (self.spark.createDataFrame([(json.dumps(marker),)], "value string")
         .coalesce(1).write.mode("errorifexists").text(f"{self.base}/commits/{version}"))
        return version

    def commits(self) -> DataFrame:
        """All commit markers (one row each): version plus whatever info was stored."""
        raw = self.spark.read.text(f"{self.base}/commits/*")
        return raw.select(F.get_json_object("value", "$.version").alias("version"), "value")

    def latest_version(self) -> str | None:
        """The newest committed version, None before the first commit; other read errors are raised."""
        try:
            row = self.commits().agg(F.max("version").alias("v")).collect()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row.v

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.base}")
        return self.spark.read.parquet(self.table_path(version, name))
