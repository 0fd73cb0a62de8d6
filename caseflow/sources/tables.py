"""Reading the domain tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy and
carry no projection of their own: Catalyst prunes columns and pushes filters
into the scan from whatever the query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The twelve tables the loads deliver.
DOMAIN_TABLES = (
    "safehouses",
    "supporters",
    "donations",
    "donation_allocations",
    "residents",
    "education_records",
    "health_wellbeing_records",
    "process_recordings",
    "home_visitations",
    "incident_reports",
    "intervention_plans",
    "social_media_posts",
)

#: Tables whose repeated rows are exact copies of one key (deduplicate on the key).
COPY_KEYS = {
    "education_records": "education_record_id",
    "process_recordings": "recording_id",
    "social_media_posts": "post_id",
}

#: Primary key per table.
KEYS = {
    "safehouses": "safehouse_id",
    "supporters": "supporter_id",
    "donations": "donation_id",
    "donation_allocations": "allocation_id",
    "residents": "resident_id",
    "education_records": "education_record_id",
    "health_wellbeing_records": "health_record_id",
    "process_recordings": "recording_id",
    "home_visitations": "visitation_id",
    "incident_reports": "incident_id",
    "intervention_plans": "plan_id",
    "social_media_posts": "post_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def unique_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact copies of tables whose repeated rows share one key.

    Copies are whole-row equal, so deduplicating on the key alone is exact and
    hashes one BIGINT instead of every long text column.
    """
    key = COPY_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of all columns. The hash skips NULLs, so which columns are NULL is hashed as well."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one of each set of equal rows; different rows may share a ``key``."""
    return df.withColumn("_row", row_fingerprint(df)).dropDuplicates([key, "_row"]).drop("_row")


class Tables:
    """Lazy accessor: ``Tables(spark, root).donations`` reads one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
