import json

from caseflow.sources.csv_load import column_profile, load_csv_files
from caseflow.sources.snapshots import SnapshotStore
from pyspark.sql.types import _parse_datatype_string


def test_load_sets_rows_aside_and_reports_unreadable_fields(spark, tmp_path):
    # Made-up rows for the test: line breaks, quotes and commas inside quotes, blank text, wrong values, CR LF line ends.
    lines = ["id,given,amount,flag,note", '9007199254740993,2024-01-02,1.50,True,"two\nlines, ""quoted"" "', "2,,2,False,no date", "x,2024-01-03,3,True,bad id",
             '4,2024-01-04,much,maybe," \t "', '5.0,2024-01-05 00:00:00,,,"back\\slash"']
    (tmp_path / "gifts.csv").write_bytes("\r\n".join(lines).encode())
    schema = _parse_datatype_string("id bigint, given date, amount decimal(18,2), flag boolean, note string, absent int")
    paths, out = {"gifts": str(tmp_path / "gifts.csv")}, str(tmp_path / "out")
    store = SnapshotStore(spark, out)
    for _ in range(2):  # a second load replaces the first
        load_csv_files(spark, paths, {"gifts": schema}, {"gifts": ["id", "given"]}, out)
        rows = {row["id"]: row for row in store.read("gifts").collect()}
        assert set(rows) == {9007199254740993, 4, 5} and store.read("gifts").schema == schema
    assert rows[9007199254740993]["note"] == 'two\nlines, "quoted" ' and str(rows[9007199254740993]["amount"]) == "1.50"
    assert rows[4]["amount"] is None and rows[4]["flag"] is None and rows[4]["note"] is None
    assert rows[5]["note"] == "back\\slash" and str(rows[5]["given"]) == "2024-01-05" and rows[5]["absent"] is None
    aside = {json.loads(row["row"])["note"]: [tuple(p) for p in row["problems"]] for row in store.read("rows_set_aside").collect()}
    assert aside == {"no date": [("given", None, "missing")], "bad id": [("id", "x", "not a valid bigint")]}
    fields = {(row["column_name"], row["value"], row["reason"]) for row in store.read("unreadable_fields").collect()}
    assert fields == {("amount", "much", "not a valid decimal(18,2)"), ("flag", "maybe", "not a valid boolean")}


def test_profile_counts_long_texts_and_empty_tables(spark):
    texts = ["a" * 70, "a" * 70, "a" * 71, "b", None]
    table = spark.createDataFrame([(text, 1.5) for text in texts], "t string, x double")
    assert {tuple(row) for row in column_profile(table, "n").collect()} == {("n", "t", 5, 1, 3), ("n", "x", 5, 0, 1)}
    assert {tuple(row) for row in column_profile(table.limit(0), "n").collect()} == {("n", "t", 0, 0, 0), ("n", "x", 0, 0, 0)}
