"""Copies of donors' data on request: every row held about the owner of an email, as JSON.

Each line names the email it answers and its table, and has all of the row's
columns, NULLs included. An export is a new version folder with a commit marker;
readers take the newest, which replaces the one before as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.maintenance import normalized_email
from caseflow.session import lasting_path
from caseflow.sources.snapshots import new_version
from caseflow.sources.tables import Tables


def rows_by_email(supporters: DataFrame, donations: DataFrame, allocations: DataFrame) -> dict[str, DataFrame]:
    """Per table its rows (email, row) that belong to supporters with an email; ``row`` holds all columns."""
    def held(table: DataFrame, owners: DataFrame, key: str) -> DataFrame:
        owned = owners.select(F.col(key).alias("_owned"), F.col("email").alias("_email"))
        return table.join(owned, F.col(key) == F.col("_owned")).select(F.col("_email").alias("email"), F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"))
    owners = supporters.select("supporter_id", normalized_email().alias("email")).where("email is not null")
    gifts = donations.select("donation_id", "supporter_id").join(owners, "supporter_id")
    return {"supporters": supporters.select(normalized_email().alias("email"), F.struct(*[F.col(f"`{c}`") for c in supporters.columns]).alias("row")).where("email is not null"),
            "donations": held(donations, owners, "supporter_id"), "donation_allocations": held(allocations, gifts, "donation_id")}


def export_donor_copies(parts: dict[str, DataFrame], base: str) -> tuple[str, DataFrame]:
    """Write the rows of ``rows_by_email``; return the folder and, read back from it, the rows exported per email."""
    spark = next(iter(parts.values())).sparkSession
    version = new_version()
    folder = f"{base.rstrip('/')}/versions/{version}"
    for name, rows in parts.items():
        (rows.select("email", F.lit(name).alias("table"), "row").write.option("ignoreNullFields", "false").json(f"{folder}/{name}"))
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(f"{base.rstrip('/')}/commits/{version}")
    written = spark.read.schema("email string, `table` string").json([f"{folder}/{name}" for name in parts])
    return folder, written.groupBy("email").agg(*[F.count_if(F.col("table") == table).alias(name) for table, name in (
        ("supporters", "supporters"), ("donations", "gifts"), ("donation_allocations", "allocations"))])


EXPORT_DONOR_DATA_SQL = r"""
WITH s AS (SELECT supporter_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM supporters)
SELECT email, count(DISTINCT supporter_id) AS supporters, count(DISTINCT donation_id) AS gifts, count(allocation_id) AS allocations
FROM s LEFT JOIN donations USING (supporter_id) LEFT JOIN donation_allocations USING (donation_id) WHERE email <> '' GROUP BY 1
"""


def export_donor_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the data of every supporter with an email; rows exported per email."""
    t = Tables(spark, root)
    _, report = export_donor_copies(rows_by_email(t.supporters, t.donations, t.donation_allocations), lasting_path(spark, root, "donor-copies"))
    return report
