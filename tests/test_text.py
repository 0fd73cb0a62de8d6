from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from caseflow.functions.text import is_ws_blank, ws_nonblank_or_null
from caseflow.sources.csv import coerce_column
from caseflow.sources.csv_load import typed_rows


def test_white_space_counts_as_blank_and_is_trimmed(spark):
    texts = [None, "", " \t\n\x0b\f\r", " a b\n", " "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_ws_blank("t"), ws_nonblank_or_null("t")).collect()
    assert [tuple(r) for r in rows] == [(True, None), (True, None), (True, None), (False, "a b"), (False, " ")]


def test_whole_numbers_are_read_exactly(spark):
    texts = ["9223372036854775807", "-12", " 7\n", "8.0", "2.5", "1e3", "9223372036854775808", "x", "", "+4", "007"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_column(F.col("t"), LongType()), coerce_column(F.col("t"), IntegerType())).collect()
    assert [r[0] for r in rows] == [2 ** 63 - 1, -12, 7, 8, 2, 1000, None, None, None, 4, 7]
    assert [r[1] for r in rows] == [None, -12, 7, 8, 2, 1000, None, None, None, 4, 7]


def test_each_field_is_converted_once(spark):
    text = spark.createDataFrame([("1", "2024-01-02")], "id string, given string")
    rows = typed_rows(text, StructType.fromDDL("id bigint, given date"), ["id"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("decimal(38,10)") == 1
