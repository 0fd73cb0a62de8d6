"""Loading CSV exports into typed tables, with a reason for every field that can't be read.

Each file is read once and converted into its table's column types. A row whose
required fields are missing or unreadable is set aside with all its text; an optional
field that can't be read becomes NULL and is reported. The loaded tables, the rows set
aside and the unreadable fields are committed together, in place of the last load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import is_ws_blank
from caseflow.session import scratch_path
from caseflow.sources.csv import coerce_column, read_text_csv
from caseflow.sources.snapshots import SnapshotStore

#: Why a field couldn't be read: (column_name, value, reason).
PROBLEMS = "array<struct<column_name: string, value: string, reason: string>>"

#: Longer texts are counted by their digest, which is just as long.
DIGEST_LENGTH = 64


def typed_rows(text: DataFrame, schema: T.StructType, required: Iterable[str] = ()) -> DataFrame:
    """Rows of text as ``row`` (the typed columns), ``problems`` and, where a required field has one, ``set_aside`` (all text as JSON).

    Columns that the text lacks are NULL, and missing where required. Other columns are dropped.
    """
    required, given = set(required), set(text.columns)
    values, problems, faults, stops = [], [], [], []
    for i, field in enumerate(schema.fields):
        own = F.col(f"`{field.name}`") if field.name in given else F.lit(None).cast("string")
        values.append(coerce_column(own, field.dataType).alias(f"_value{i}"))
        value = F.col(f"_value{i}")

        def problem(reason: str, name: str = field.name, own: Column = own) -> Column:
            return F.struct(F.lit(name).alias("column_name"), own.alias("value"), F.lit(reason).alias("reason"))
        unreadable = value.isNull() & ~is_ws_blank(own)
        found = F.when(unreadable, problem(f"not a valid {field.dataType.simpleString()}"))
        problems.append(found.when(value.isNull(), problem("missing")) if field.name in required else found)
        faults.append(value.isNull() if field.name in required else unreadable)
        if field.name in required:
            stops.append(value.isNull())
    # Each field is converted once. Problems and the row's text are only put together where there are some.
    row = F.struct(*[F.col(f"_value{i}").alias(field.name) for i, field in enumerate(schema.fields)])
    return text.select("*", *values).select(
        row.alias("row"), F.when(reduce(or_, faults), F.array_compact(F.array(*problems)).cast(PROBLEMS)).otherwise(F.array().cast(PROBLEMS)).alias("problems"),
        F.when(reduce(or_, stops, F.lit(False)), F.to_json(F.struct(*[F.col(f"`{c}`") for c in text.columns]))).alias("set_aside"))


def load_csv_files(spark: SparkSession, paths: Mapping[str, str], schemas: Mapping[str, T.StructType], required: Mapping[str, list[str]], out: str) -> str:
    """Load ``paths`` (table name to CSV file or folder) and commit them under ``out``; returns the version.

    Beside the tables it holds ``rows_set_aside`` (table_name, row, problems) and
    ``unreadable_fields`` (table_name, row, column_name, value, reason) of the rows that were loaded.
    """
    tables, aside, unreadable = {}, [], []
    for name, path in paths.items():
        staged = typed_rows(read_text_csv(spark, path), schemas[name], required.get(name, []))
        folder = scratch_path(spark, f"csv-{name}")
        staged.write.parquet(folder)  # the file is parsed once; the three results below read this
        staged = spark.read.schema(staged.schema).parquet(folder)
        loaded = staged.where("set_aside is null")
        tables[name] = loaded.select("row.*")
        aside.append(staged.where("set_aside is not null").select(F.lit(name).alias("table_name"), F.col("set_aside").alias("row"), "problems"))
        unreadable.append(loaded.where(F.size("problems") > 0).select(F.lit(name).alias("table_name"), F.to_json("row").alias("row"), F.inline("problems")))
    reports = {"rows_set_aside": reduce(DataFrame.unionAll, aside), "unreadable_fields": reduce(DataFrame.unionAll, unreadable)}
    return SnapshotStore(spark, out).commit(tables | reports, {"kind": "csv-load"})


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column, from one pass: (table_name, column_name, rows_loaded, nulls, distinct_values)."""
    def cell(column: str) -> Column:
        text = F.col(f"`{column}`").cast("string")
        return F.struct(F.lit(column).alias("column_name"), F.when(F.length(text) < DIGEST_LENGTH, text).otherwise(F.sha2(text, 256)).alias("value"))
    values = table.select(F.inline(F.array(*map(cell, table.columns)))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    none = table.sparkSession.createDataFrame([(c, None, 0) for c in table.columns], "column_name string, value string, n bigint")
    return values.unionAll(none).groupBy("column_name").agg(
        F.sum("n").alias("rows_loaded"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values")).select(F.lit(name).alias("table_name"), "column_name", "rows_loaded", "nulls", "distinct_values")
