"""CSV sources: typed reads with explicit coercion rules, and type-inferring reads.

Files are read as text with a header (quoted fields may hold commas and line
breaks; CR LF and LF line ends both work) and converted column by column with
native ``try_*`` casts, so one bad value becomes NULL (or a rejected row) instead
of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.text import is_ws_blank, ws_nonblank_or_null

#: Text that marks a missing value in exported spreadsheets and data frames.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

#: Text read as true / false for yes-no columns.
TRUE_TOKENS = ["True", "true", "1"]
FALSE_TOKENS = ["False", "false", "0"]


def read_text_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column as text.

    Line breaks inside quotes are kept. A file is then read from start to end by one
    task, so large exports should come as several files; turn ``multiline`` off for
    files without such texts, and Spark splits them.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("inferSchema", False).csv(path))


def coerce_column(c: Column, dtype: T.DataType, required: bool = False) -> Column:
    """Text to ``dtype``: blank or unparsable gives NULL.

    Flags: True/true/1 is true; a required flag is otherwise false, an
    optional flag is false only for False/false/0. Integers accept '8.0',
    rounding half to even.
    """
    v = ws_nonblank_or_null(c)
    if isinstance(dtype, T.BooleanType):
        if required:
            return F.coalesce(v.isin(TRUE_TOKENS), F.lit(False))
        return F.when(v.isin(TRUE_TOKENS), F.lit(True)).when(v.isin(FALSE_TOKENS), F.lit(False))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        # A decimal holds every BIGINT exactly; a double doesn't beyond 2^53. Plain digits need neither.
        return F.coalesce(F.when(v.rlike(r"^-?\d{1,18}$"), v.try_cast(dtype)), F.bround(v.try_cast("decimal(38,10)"), 0).try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.try_to_date(v, "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(v)))
    if isinstance(dtype, T.StringType):
        return F.when(~is_ws_blank(c), c)
    return v.try_cast(dtype)


def coerce_types(text: DataFrame, schema: T.StructType, required: list[str] | None = None,
                 strict: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Staging text to a typed table.

    Columns missing from the file become NULL. Rows whose ``strict`` columns
    (e.g. a required timestamp) fail to parse go to the rejects frame with the
    column named. Returns (typed rows, rejected text rows with ``failed_column``).
    """
    required = set(required or [])
    strict = list(strict or [])
    cols = []
    for field in schema.fields:
        if field.name in text.columns:
            cols.append(coerce_column(F.col(field.name), field.dataType, field.name in required).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    typed = text.select(*cols, *[F.col(c).alias(f"_raw_{c}") for c in strict if c in text.columns])
    failed = F.lit(None).cast("string")
    for c in reversed([c for c in strict if c in text.columns]):
        failed = F.when(F.col(c).isNull() & F.col(f"_raw_{c}").isNotNull() & ~is_ws_blank(f"_raw_{c}"),
                        F.lit(c)).otherwise(failed)
    typed = typed.withColumn("failed_column", failed)
    good = typed.filter(F.col("failed_column").isNull()).select(*[f.name for f in schema.fields])
    bad = typed.filter(F.col("failed_column").isNotNull()).drop(*[f"_raw_{c}" for c in strict])
    return good, bad


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType, required: list[str] | None = None,
                   strict: list[str] | None = None, multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Headered CSV into a fixed schema; returns (typed rows, rejected rows)."""
    return coerce_types(read_text_csv(spark, path, multiline), schema, required, strict)


def read_inferred_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                      missing: list[str] = MISSING_TOKENS, multiline: bool = True) -> DataFrame:
    """CSV with types inferred after missing-value tokens become NULL.

    One aggregate pass counts, per column, the values that parse as integer,
    double, date and timestamp; each column takes the narrowest type every
    non-NULL value fits. Whole numbers too long for BIGINT keep their column as text.
    """
    text = read_text_csv(spark, path, multiline)
    if columns:
        text = text.select(*columns)
    clean = text.select(*[F.when(~F.col(c).isin(missing) & F.col(c).isNotNull(), F.col(c)).alias(c)
                          for c in text.columns])
    checks = []
    for c in clean.columns:
        v = F.col(c)
        whole = v.rlike(r"^[+-]?\d+$")
        checks += [F.count(v).alias(f"{c}__n"),
                   F.count(F.when(whole, v.try_cast("bigint"))).alias(f"{c}__int"),
                   F.count(F.when(~whole | v.try_cast("bigint").isNotNull(), v.try_cast("double"))).alias(f"{c}__dbl"),
                   F.count(F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd")))
                   .alias(f"{c}__date"),
                   F.count(F.try_to_timestamp(v)).alias(f"{c}__ts"),
                   F.count(F.when(v.isin(TRUE_TOKENS[:2] + FALSE_TOKENS[:2]), 1)).alias(f"{c}__bool")]
    stats = clean.agg(*checks).collect()[0]
    out = []
    for c in clean.columns:
        n = stats[f"{c}__n"]
        v = F.col(c)
        if n and stats[f"{c}__bool"] == n:
            out.append(v.isin(TRUE_TOKENS).alias(c))
        elif n and stats[f"{c}__int"] == n:
            out.append(v.try_cast("bigint").alias(c))
        elif n and stats[f"{c}__dbl"] == n:
            out.append(v.try_cast("double").alias(c))
        elif n and stats[f"{c}__date"] == n:
            out.append(F.try_to_date(v, "yyyy-MM-dd").alias(c))
        elif n and stats[f"{c}__ts"] == n:
            out.append(F.try_to_timestamp(v).alias(c))
        else:
            out.append(v.alias(c))
    return clean.select(*out)
