import datetime as dt

import pytest

from caseflow.operators import edge as E
from caseflow.plans import ledger_reports as L
from caseflow.plans import views as V
from tests.oracle import assert_matches

CASES = [
    (V.resident_status_job, V.RESIDENT_STATUS_SQL),
    (V.resident_directory_job, V.RESIDENT_DIRECTORY_SQL),
    (V.cases_needing_attention_job, V.CASES_NEEDING_ATTENTION_SQL),
    (V.conference_schedule_job, V.CONFERENCE_SCHEDULE_SQL),
    (V.session_log_job, V.SESSION_LOG_SQL),
    (V.visit_log_job, V.VISIT_LOG_SQL),
    (V.safehouse_directory_job, V.SAFEHOUSE_DIRECTORY_SQL),
    (V.faceted_search_job, V.FACETED_SEARCH_SQL),
    (V.recent_donations_job, V.RECENT_DONATIONS_SQL),
    (V.donations_between_job, V.DONATIONS_BETWEEN_SQL),
    (V.donor_history_job, V.DONOR_HISTORY_SQL),
    (V.lookup_values_job, V.LOOKUP_VALUES_SQL),
    (E.first_allocation_job, E.FIRST_ALLOCATION_SQL),
    (E.top_program_job, E.TOP_PROGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_subcategory_round_trip_always_holds(spark, odd_root):
    df = V.subcategory_labels_job(spark, odd_root)
    assert df.filter("not round_trip_ok").count() == 0


def test_caseload_profile_rules(spark):
    # Made-up resident rows for the test.
    rows = [
        (1, " A-1 ", "C1", 1, "  ", "high ", None, True, " Blind ", False, None, " Assess ", " Family ", *[True] + [False] * 9),
        (2, None, " C2", 1, "ACTIVE", None, " ", False, None, True, " ADHD ", None, None, *[False] * 10),
        (3, "", "", 2, "in progress care", None, None, False, None, False, None, "Only A", "  ", *[False] * 9 + [True]),
    ]
    schema = ("resident_id long, internal_code string, case_control_no string, safehouse_id long, case_status string, "
              "current_risk_level string, initial_risk_level string, is_pwd boolean, pwd_type string, "
              "has_special_needs boolean, special_needs_diagnosis string, initial_case_assessment string, "
              "reintegration_type string, " + ", ".join(f"{f} boolean" for f, _ in V.SUBCATEGORY_LABELS))
    residents = spark.createDataFrame(rows, schema)
    houses = spark.createDataFrame([(1, " House One ")], "safehouse_id long, name string")
    out = {r.resident_id: r for r in V.caseload_profiles(residents, houses).collect()}
    assert out[1].resident_code == "A-1" and out[1].risk_level == "High"
    assert out[1].display_status == "Active Care" and out[1].disability_type == "Blind"
    assert out[1].reintegration_plan == "Assess\n\nReintegration type: Family"
    assert out[1].labels == ["Orphaned"] and out[1].safehouse_name == "House One"
    assert out[2].resident_code == "C2" and out[2].display_status == "Active"
    assert out[2].risk_level == "Low" and out[2].disability_type == "ADHD"
    assert out[3].resident_code == "3" and out[3].display_status == "In Progress Care"
    assert out[3].reintegration_plan == "Only A" and out[3].labels == ["Child with HIV"]
    assert out[3].safehouse_name == ""
    kpis = L.caseload_kpis(V.caseload_profiles(residents, houses)).collect()[0]
    assert (kpis.total, kpis.active_care, kpis.critical) == (3, 1, 0)


def test_supporter_directory_rules(spark):
    # Made-up supporter rows for the test.
    rows = [
        (1, " Ana ", None, None, None, "a@x", None, "MonetaryDonor", " active", None, None),
        (2, " ", " Org ", " Jo ", " Cruz ", None, "", "new_code", "on_hold", dt.datetime(2020, 1, 2, 5), None),
        (3, None, None, None, None, " ", None, "", "", None, dt.date(2019, 5, 1)),
        (4, "Anonymous Friend", None, None, None, "b@x", "1", " Volunteer ", "PROSPECT", None, None),
    ]
    schema = ("supporter_id long, display_name string, organization_name string, first_name string, "
              "last_name string, email string, phone string, supporter_type string, status string, "
              "created_at timestamp_ntz, first_donation_date date")
    out = {r.supporter_id: r for r in V.supporter_directory(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].name == "Ana" and out[1].status == "Active" and out[1].supporter_type == "Monetary Donor"
    assert out[2].name == "Jo Cruz" and out[2].supporter_type == "New code" and out[2].status == "On hold"
    assert out[2].is_anonymous and out[2].joined == dt.date(2020, 1, 2)
    assert out[3].name == "Supporter 3" and out[3].supporter_type == "Monetary Donor"
    assert out[3].joined == dt.date(2019, 5, 1) and out[3].email == " "
    assert out[4].is_anonymous and out[4].supporter_type == "Volunteer" and out[4].status == "Prospect"


def test_contribution_ledger_shapes(spark):
    # Made-up gifts for the test.
    gifts = spark.createDataFrame([
        (1, 10, "Monetary", dt.date(2024, 1, 1), "100.00", None, None, None),
        (2, None, " InKind", dt.date(2024, 1, 2), "50.00", "0.00", None, "php"),
        (3, 99, "SocialMedia", dt.date(2024, 1, 3), None, "1200.00", " reach ", ""),
        (4, 10, "Pledge", dt.date(2024, 1, 4), "7.00", "3.00", None, None),
        (5, 10, "Time", dt.date(2024, 1, 5), None, "4.50", "hours", None),
    ], "donation_id long, supporter_id long, donation_type string, donation_date date, amount string, "
       "estimated_value string, impact_unit string, currency_code string")
    gifts = gifts.selectExpr("donation_id", "supporter_id", "donation_type", "donation_date",
                             "cast(amount as decimal(18,2)) amount",
                             "cast(estimated_value as decimal(18,2)) estimated_value", "impact_unit", "currency_code")
    sup = spark.createDataFrame([(10, "Dee", None, None, None)],
                                "supporter_id long, display_name string, organization_name string, "
                                "first_name string, last_name string")
    sup = sup.selectExpr("*", "cast(null as string) email", "cast(null as string) phone",
                         "cast(null as string) supporter_type", "cast(null as string) status",
                         "cast(null as timestamp_ntz) created_at", "cast(null as date) first_donation_date")
    allocs = spark.createDataFrame([(7, 1, 1, " Education "), (6, 1, 99, "Transport"), (8, 4, None, "Outreach")],
                                   "allocation_id long, donation_id long, safehouse_id long, program_area string")
    allocs = allocs.selectExpr("*", "cast(1 as decimal(18,2)) amount_allocated", "date'2024-01-01' allocation_date")
    houses = spark.createDataFrame([(1, "North")], "safehouse_id long, name string")
    rows = V.contribution_ledger(gifts, sup, allocs, houses).collect()
    assert [r.donation_id for r in rows] == [5, 4, 3, 2, 1]
    by = {r.donation_id: r for r in rows}
    assert by[1].allocation_program == "Education" and by[1].allocation_safehouse == "North"
    assert by[2].supporter_name == "Guest donor" and float(by[2].estimated_value) == 50.0 and by[2].currency == "php"
    assert by[3].supporter_name == "Supporter 99" and by[3].reach == "1200.00 reach" and by[3].currency == "PHP"
    assert by[4].contribution_type == "Monetary" and by[4].allocation_program == ""
    assert by[5].contribution_type == "Time / Volunteer" and float(by[5].hours) == 4.5 and float(by[5].amount) == 0


def test_activity_feed_orders_ids_as_text(spark):
    gifts = spark.createDataFrame([(9, dt.date(2024, 1, 1), "1234.50"), (10, dt.date(2024, 1, 1), None)],
                                  "donation_id long, donation_date date, amount string") \
        .selectExpr("donation_id", "donation_date", "cast(amount as decimal(18,2)) amount")
    empty_v = spark.createDataFrame([], "visitation_id long, visit_date date, social_worker string")
    empty_i = spark.createDataFrame([], "incident_id long, incident_date date, incident_type string, reported_by string")
    empty_s = spark.createDataFrame([], "recording_id long, session_date date, social_worker string")
    rows = V.activity_feed(gifts, empty_v, empty_i, empty_s).collect()
    assert [r.event_id for r in rows] == ["donation-9", "donation-10"]
    assert rows[0].description == "Donation received: ₱1,235"
    assert rows[1].description == "Donation received: ₱"


def test_donations_between_rejects_reversed_range(spark, root):
    from caseflow.sources.tables import Tables
    t = Tables(spark, root)
    with pytest.raises(ValueError):
        V.donations_between(t.donations, t.supporters, t.donation_allocations,
                            dt.date(2024, 12, 31), dt.date(2024, 1, 1))
