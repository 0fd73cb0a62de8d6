import datetime as dt

from pyspark.sql import types as T

from caseflow.sources import csv as C


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return str(path)


def test_typed_read_applies_coercion_rules(spark, tmp_path):
    # Made-up rows for the test, with CR LF line ends and a quoted comma.
    text = ("id,name,flag,opt_flag,count,when,at\r\n"
            "1,\"Cruz, Ana\",true,False,8.0,2024-01-02,2024-01-02 03:04:05\r\n"
            "2,,yes,yes,2.5,bad,2024-02-03 00:00:00\r\n"
            "3,Bo,1,,3.5,,not a time\r\n")
    path = _write(tmp_path, "t.csv", text)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("flag", T.BooleanType()), T.StructField("opt_flag", T.BooleanType()),
                           T.StructField("count", T.IntegerType()), T.StructField("when", T.DateType()),
                           T.StructField("at", T.TimestampNTZType()), T.StructField("absent", T.StringType())])
    good, bad = C.read_table_csv(spark, path, schema, required=["flag"], strict=["at"])
    rows = {r.id: r for r in good.collect()}
    assert rows[1].name == "Cruz, Ana" and rows[1].flag is True and rows[1].opt_flag is False
    assert rows[1]["count"] == 8 and rows[1].when == dt.date(2024, 1, 2)
    assert rows[1].at == dt.datetime(2024, 1, 2, 3, 4, 5) and rows[1].absent is None
    assert rows[2].name is None and rows[2].flag is False and rows[2].opt_flag is None
    assert rows[2]["count"] == 2 and rows[2].when is None
    assert set(rows) == {1, 2}
    rejected = bad.collect()
    assert len(rejected) == 1 and rejected[0].failed_column == "at" and rejected[0].id == 3
    assert rejected[0]["count"] == 4


def test_inferred_read_treats_missing_tokens_as_null(spark, tmp_path):
    # Made-up rows for the test.
    text = "a,b,c,d,e\n1,2.5,None,2024-01-01,True\nNA,3,x,n/a,false\n3,,y,2024-02-01,\n"
    path = _write(tmp_path, "i.csv", text)
    df = C.read_inferred_csv(spark, path)
    types = dict(df.dtypes)
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "date", "e": "boolean"}
    rows = df.orderBy("c").collect()
    assert rows[0].c is None and rows[0].a == 1 and rows[1].a is None and rows[1].d is None


def test_table_round_trip_through_csv(spark, root, tmp_path):
    from caseflow.sources.tables import read_table
    from pyspark.sql import functions as F
    gifts = read_table(spark, root, "donations")
    out = str(tmp_path / "gifts")
    (gifts.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    good, bad = C.read_table_csv(spark, out, gifts.schema, strict=["donation_date"], multiline=True)
    # CSV has one spelling for NULL and empty text, so empty text comes back as NULL.
    gifts = gifts.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in gifts.dtypes])
    assert bad.count() == 0
    assert good.exceptAll(gifts).count() == 0 and gifts.exceptAll(good).count() == 0
