"""Results must not depend on how the input happens to be partitioned."""

from caseflow.operators.edge import first_allocation, top_program
from caseflow.operators.evaluation import assign_folds
from caseflow.operators.ranking import exact_quantiles
from caseflow.operators.ranking import with_neighbours
from caseflow.plans.features import education_checkin_pairs
from caseflow.sources.tables import Tables


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_operators_ignore_input_partitioning(spark, odd_root):
    t = Tables(spark, odd_root)
    edu, gifts, allocs = t.education_records, t.donations, t.donation_allocations
    assert _same(education_checkin_pairs(edu), education_checkin_pairs(edu.repartition(7, "education_record_id")))
    assert _same(exact_quantiles(edu, ["education_level"], "progress_percent", [0.1, 0.5, 0.9]),
                 exact_quantiles(edu.repartition(5), ["education_level"], "progress_percent", [0.1, 0.5, 0.9]))
    assert _same(first_allocation(allocs), first_allocation(allocs.repartition(9)))
    assert _same(top_program(gifts, allocs), top_program(gifts.repartition(3), allocs.repartition(11)))
    sup = t.supporters.select("supporter_id")
    assert _same(assign_folds(sup, "supporter_id", 5, 42), assign_folds(sup.repartition(6), "supporter_id", 5, 42))


def test_neighbours_across_ranges(spark):
    rows = [("hot", i // 3, i, None if i % 5 == 0 else i) for i in range(400)] + [(f"k{i}", 0, 1000 + i, i) for i in range(40)] + [(None, 0, 1, 1)]
    df = spark.createDataFrame(rows, "k string, day long, id long, v long").repartition(5)
    found = {(r.k, r.id): (r.pos, r.previous and r.previous.v, r.following and r.following.v, r.previous is None, r.following is None)
             for r in with_neighbours(df, "k", ["day", "id"], ["v"]).collect()}
    assert len(found) == 440 and found["k7", 1007] == (0, None, None, True, True)
    for i in range(400):
        assert found["hot", i] == (i, rows[i - 1][3] if i else None, rows[i + 1][3] if i < 399 else None, i == 0, i == 399)
