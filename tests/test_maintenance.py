from pyspark.sql import functions as F

from caseflow.operators import maintenance as M
from caseflow.plans import features
from caseflow.sources.tables import Tables
from tests.oracle import assert_matches


def test_double_gifts_go_with_their_allocations(spark, odd_root):
    t = Tables(spark, odd_root)
    doubles = M.double_gifts(t.donations)
    after = M.remove_gifts(t.donations, t.donation_allocations, doubles)
    gone = {r.donation_id for r in doubles.collect()}
    rest = [c for c in t.donations.columns if c != "donation_id"]
    first = {}
    for row in sorted(t.donations.collect(), key=lambda r: r.donation_id or 0):
        first.setdefault(tuple(row[c] for c in rest), row.donation_id)
    expected = {r.donation_id: first[tuple(r[c] for c in rest)] for r in t.donations.collect()
                if r.donation_id != first[tuple(r[c] for c in rest)]}
    assert {r.donation_id: r.kept_donation_id for r in doubles.collect()} == expected
    assert M.double_gifts(after["donations"]).isEmpty()
    assert after["donation_allocations"].where(F.col("donation_id").isin(list(gone))).isEmpty()


def test_intake_form_gives_its_first_error(spark):
    # Made-up forms: a good one, then one fault each.
    good = ("A", "2010-02-28", "Active", "Neglected", "Low", "2024-01-05", " 3 ", "CW-1")
    forms = {None: good, "full_name is required.": (" ", *good[1:]), "date_of_birth is not a date (yyyy-MM-dd).": ("A", "2010-02-30", *good[2:]),
             "safehouse_id is required.": (*good[:6], None, "CW-1"), "safehouse_id is not a number.": (*good[:6], "x", "CW-1"),
             "safehouse_id does not exist.": (*good[:6], "4", "CW-1")}
    rows = spark.createDataFrame([(str(error), *form) for error, form in forms.items()], "expected string, " + ", ".join(f"{c} string" for c in M.INTAKE_FIELDS))
    checked = M.validate_resident_intake(rows, spark.createDataFrame([(3,)], "safehouse_id bigint")).collect()
    assert len(checked) == len(forms) and all(str(r.error) == r.expected for r in checked)


def test_attendance_history_matches_sql(spark, root):
    assert_matches(features.checkin_attendance_history_job(spark, root), features.CHECKIN_ATTENDANCE_HISTORY_SQL, root)
