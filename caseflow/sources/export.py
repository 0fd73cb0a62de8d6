"""JSON export of report parts: one folder of JSON lines per part, NULL fields left out.

Each export is written as a new version folder and committed with a marker,
so a newer export for the same year supersedes the earlier one without
anything being deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.snapshots import new_version


def export_json(parts: dict[str, DataFrame], base: str) -> tuple[str, DataFrame]:
    """Write each part as JSON lines (ISO dates, decimals as numbers, NULL fields omitted)."""
    spark = next(iter(parts.values())).sparkSession
    version = new_version()
    folder = f"{base.rstrip('/')}/versions/{version}"
    written = []
    for name, df in parts.items():
        n = df.count()
        (df.write.option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
         .option("ignoreNullFields", "true").json(f"{folder}/{name}"))
        back = spark.read.json(f"{folder}/{name}").count() if n else 0
        written.append((name, n, back))
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(f"{base.rstrip('/')}/commits/{version}")
    return folder, spark.createDataFrame(written, "part string, rows_written bigint, rows_read_back bigint")


def export_report_json_job(spark: SparkSession, root: str) -> DataFrame:
    from caseflow.plans.reports import REPORT_YEAR, annual_report
    from caseflow.session import lasting_path
    from caseflow.sources.tables import Tables

    _, report = export_json(annual_report(Tables(spark, root), REPORT_YEAR),
                            f"{lasting_path(spark, root, 'report-export')}/year={REPORT_YEAR}")
    return report.withColumn("rows_read_back", F.col("rows_read_back").cast("bigint"))
