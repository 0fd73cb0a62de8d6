"""Descriptive statistics, data-quality profiles and hypothesis tests.

Every statistic is reduced on Spark to a few numbers per group (counts, sums,
centred sums of squares, exact quantiles from distributed running totals);
p-values are computed from those reduced rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.distributions import chi2_upper_p, f_upper_p, t_two_sided_p
from caseflow.operators.ranking import (distinct_value_counts, exact_quantiles, mid_ranks, moments_from_counts,
                                       quantiles_from_counts)
from caseflow.sources.tables import DOMAIN_TABLES, Tables

#: Category columns profiled per table.
PROFILED_CATEGORIES = {
    "residents": ["case_status", "case_category", "religion", "referral_source"],
    "supporters": ["supporter_type", "acquisition_channel", "region", "status"],
    "home_visitations": ["visit_type", "visit_outcome", "family_cooperation_level"],
    "social_media_posts": ["platform", "post_type"],
}

#: Yes/no flags profiled per table.
PROFILED_FLAGS = {
    "residents": ["sub_cat_orphaned", "sub_cat_trafficked", "sub_cat_child_labor", "sub_cat_physical_abuse",
                  "sub_cat_sexual_abuse", "sub_cat_osaec", "sub_cat_cicl", "sub_cat_at_risk",
                  "sub_cat_street_child", "sub_cat_child_with_hiv"],
    "donations": ["is_recurring"],
    "health_wellbeing_records": ["medical_checkup_done", "dental_checkup_done", "psychological_checkup_done"],
    "incident_reports": ["resolved"],
    "home_visitations": ["safety_concerns_noted", "follow_up_needed"],
}

#: Numeric columns described per table.
DESCRIBED_COLUMNS = {
    "health_wellbeing_records": ["general_health_score", "nutrition_score", "sleep_quality_score",
                                 "energy_level_score", "bmi"],
    "education_records": ["attendance_rate", "progress_percent"],
    "social_media_posts": ["impressions", "reach", "likes", "comments", "shares", "saves", "engagement_rate"],
}

#: Numeric columns screened for outliers per table.
OUTLIER_COLUMNS = {
    "donations": ["amount", "estimated_value"],
    "education_records": ["progress_percent"],
    "social_media_posts": ["engagement_rate"],
    "process_recordings": ["session_duration_minutes"],
}

#: Contingency tables: name -> (table, row column, column column).
CROSSTABS = {
    "risk": ("residents", "initial_risk_level", "current_risk_level"),
    "reintegration": ("residents", "reintegration_type", "reintegration_status"),
    "incident": ("incident_reports", "incident_type", "severity"),
    "emotion": ("process_recordings", "emotional_state_observed", "emotional_state_end"),
    "visit": ("home_visitations", "family_cooperation_level", "visit_outcome"),
}

#: Emotional states from most distressed to most positive (ranks 0 to 8).
EMOTION_SCALE = ["Distressed", "Angry", "Anxious", "Withdrawn", "Sad", "Neutral", "Calm", "Hopeful", "Happy"]

#: Child column -> parent key pairs checked for referential integrity.
KEY_PAIRS = [
    ("donations", "supporter_id", "supporters", "supporter_id"),
    ("donation_allocations", "donation_id", "donations", "donation_id"),
    ("donation_allocations", "safehouse_id", "safehouses", "safehouse_id"),
    ("donations", "referral_post_id", "social_media_posts", "post_id"),
    ("residents", "safehouse_id", "safehouses", "safehouse_id"),
    ("education_records", "resident_id", "residents", "resident_id"),
    ("health_wellbeing_records", "resident_id", "residents", "resident_id"),
    ("process_recordings", "resident_id", "residents", "resident_id"),
    ("home_visitations", "resident_id", "residents", "resident_id"),
    ("incident_reports", "resident_id", "residents", "resident_id"),
    ("intervention_plans", "resident_id", "residents", "resident_id"),
]

HEALTH_MATRIX_COLUMNS = ["general_health_score", "nutrition_score", "sleep_quality_score",
                         "energy_level_score", "bmi"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _melt(df: DataFrame, id_cols: list[str], columns: list[str], value_type: str,
          name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Wide to long in one pass (no per-column scans)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast(value_type).alias("v")) for c in columns])
    return df.select(*id_cols, F.explode(pairs).alias("_p")).select(
        *id_cols, F.col("_p.n").alias(name_col), F.col("_p.v").alias(value_col))


# ---------------------------------------------------------------- profiles

def value_counts(frames: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """Frequency of every non-NULL value of each profiled column, one pass per table."""
    parts = []
    for table, cols in columns.items():
        long = _melt(frames[table], [], cols, "string").filter(F.col("value").isNotNull())
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "frequency"))
    return _union_all(parts)


def flag_rates(frames: dict[str, DataFrame], flags: dict[str, list[str]]) -> DataFrame:
    parts = []
    for table, cols in flags.items():
        agg = frames[table].agg(*[F.count_if(F.col(c)).alias(f"t_{c}") for c in cols],
                                *[F.count(F.col(c)).alias(f"n_{c}") for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("true_count"),
                                            F.col(f"n_{c}").alias("rows")) for c in cols]))
        parts.append(agg.select(rows.alias("r")).select(F.lit(table).alias("table_name"), "r.*"))
    return _union_all(parts).withColumn(
        "pct_true", F.when(F.col("rows") > 0, 100.0 * F.col("true_count") / F.col("rows")))


def null_profile(frames: dict[str, DataFrame], by: dict[str, str] | None = None) -> DataFrame:
    """NULL count of every column of every table, plus per-group counts where ``by`` names a column.

    A grouped table is read once: the whole-table counts are sums over its groups (NULL group included).
    """
    parts = []
    for table, df in frames.items():
        cols = df.columns
        stats = [F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)] + \
            [F.count(F.lit(1)).alias("_rows")]

        def long(frame, group_value):
            rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
                                       for i, c in enumerate(cols)]))
            return frame.select(group_value.alias("group_value"), "_rows", rows.alias("r")).select(
                F.lit(table).alias("table_name"), "r.column_name", "group_value", "r.missing",
                F.col("_rows").alias("rows"))

        if by and table in by:
            g = by[table]
            grouped = df.groupBy(F.col(g).cast("string").alias("_g")).agg(*stats)
            whole = grouped.agg(*[F.sum(f"m_{i}").alias(f"m_{i}") for i in range(len(cols))],
                                F.sum("_rows").alias("_rows"))
            parts.append(long(whole, F.lit(None).cast("string")))
            parts.append(long(grouped.filter(F.col("_g").isNotNull()), F.col("_g")))
        else:
            parts.append(long(df.agg(*stats), F.lit(None).cast("string")))
    return _union_all(parts)


def key_integrity(frames: dict[str, DataFrame], pairs=KEY_PAIRS) -> DataFrame:
    """Reference checks per (child column, parent key), from one pass over each table and one shuffle of its keys.

    Every key is tagged with the parent table it belongs to and the column it stands in,
    so all columns that refer to a parent meet its keys in one aggregate.
    """
    cells: dict[str, list] = {}
    for parent, pkey in dict.fromkeys((parent, pkey) for _, _, parent, pkey in pairs):
        cells.setdefault(parent, []).append((parent, -1, pkey))
    for i, (child, ccol, parent, _) in enumerate(pairs):
        cells.setdefault(child, []).append((parent, i, ccol))
    keys = _union_all([frames[table].select(F.inline(F.array(*[
        F.struct(F.lit(parent).alias("parent"), F.lit(role).alias("role"), F.col(c).alias("k")) for parent, role, c in found])))
        for table, found in cells.items()]).filter(F.col("k").isNotNull() | (F.col("role") == -1))
    uses = keys.groupBy("parent", "k").agg(F.count_if(F.col("role") == -1).alias("copies"),
                                           *[F.count_if(F.col("role") == i).alias(f"n_{i}") for i in range(len(pairs))])
    totals = []
    for i, (_, _, parent, _) in enumerate(pairs):
        used, known = F.col(f"n_{i}") > 0, F.col("copies") > 0
        totals += [F.count_if((F.col("parent") == parent) & (F.col("copies") > 1)).alias(f"dup_{i}"), F.count_if(used).alias(f"keys_{i}"),
                   F.count_if(used & known).alias(f"hits_{i}"), F.sum(F.when(known, F.col(f"n_{i}"))).alias(f"rows_{i}")]
    rows = []
    for i, (child, ccol, parent, pkey) in enumerate(pairs):
        found, hits = F.col(f"keys_{i}"), F.col(f"hits_{i}")
        rows.append(F.struct(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pkey}").alias("parent"), F.col(f"dup_{i}").alias("duplicate_parent_keys"),
            found.alias("child_keys"), hits.alias("matched_keys"), (found - hits).alias("orphan_keys"),
            F.when(found > 0, hits / found).alias("matched_share"), hits.alias("parents_with_children"),
            F.when(hits > 0, F.col(f"rows_{i}") / hits).alias("mean_children")))
    return uses.agg(*totals).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- descriptive statistics

def _long_numeric(frames: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    return _union_all([
        _melt(frames[t], [], cols, "double").select(F.lit(t).alias("table_name"), "column_name", "value")
        for t, cols in columns.items()]).filter(F.col("value").isNotNull())


def describe(long: DataFrame, group_cols: list[str], value_col: str = "value") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles, max per group (one pass over the rows)."""
    counts = distinct_value_counts(long, group_cols, value_col)
    moments = moments_from_counts(counts, group_cols, value_col)
    qs = quantiles_from_counts(counts, group_cols, value_col, [0.25, 0.5, 0.75])
    return moments.join(qs, group_cols).select(
        *group_cols, "count", "mean", "std", "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("median"), F.col("q_2").alias("q75"), "max")


def describe_columns(frames: dict[str, DataFrame], columns=DESCRIBED_COLUMNS) -> DataFrame:
    return describe(_long_numeric(frames, columns), ["table_name", "column_name"])


def approx_describe_columns(frames: dict[str, DataFrame], columns=DESCRIBED_COLUMNS,
                            accuracy: int = 10000) -> DataFrame:
    """As ``describe_columns`` but quartiles from a bounded-memory sketch (rank error <= 1/accuracy)."""
    long = _long_numeric(frames, columns)
    return long.groupBy("table_name", "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.max("value").alias("max"),
    ).select("table_name", "column_name", "count", "mean", "min", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def _with_all_groups(groups: DataFrame, figures: DataFrame, count: str) -> DataFrame:
    """``figures`` with a row for each of ``groups``: NULLs and a ``count`` of 0 where it has none."""
    return groups.distinct().join(figures, groups.columns, "left").select(*figures.columns).fillna(0, [count])


def grouped_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Mean, exact median, sample std and count of ``value`` per non-NULL ``by``; a group without values has count 0."""
    base = df.filter(F.col(by).isNotNull() & F.col(value).isNotNull()).select(
        F.col(by), F.col(value).cast("double").alias("value"))
    counts = distinct_value_counts(base, [by], "value")
    moments = moments_from_counts(counts, [by], "value")
    med = quantiles_from_counts(counts, [by], "value", [0.5]).withColumnRenamed("q_0", "median")
    return _with_all_groups(df.filter(F.col(by).isNotNull()).select(by), moments.join(med, by).select(by, "mean", "median", "std", "count"), "count")


def progress_by_education_level(education: DataFrame) -> DataFrame:
    return grouped_stats(education, "education_level", "progress_percent")


def engagement_by_platform(posts: DataFrame) -> DataFrame:
    dims = ["platform", "post_type", "content_topic"]
    long = _melt(posts, ["engagement_rate"], dims, "string", "dimension", "value") \
        .filter(F.col("value").isNotNull())
    counts = distinct_value_counts(long, ["dimension", "value"], "engagement_rate")
    moments = moments_from_counts(counts, ["dimension", "value"], "engagement_rate")
    med = quantiles_from_counts(counts, ["dimension", "value"], "engagement_rate", [0.5])
    figures = moments.join(med, ["dimension", "value"]).select(
        "dimension", "value", F.col("mean").alias("mean_rate"), F.col("q_0").alias("median_rate"),
        F.col("std").alias("std_rate"), F.col("count").alias("posts"))
    return _with_all_groups(long.select("dimension", "value"), figures, "posts")


def iqr_outliers(frames: dict[str, DataFrame], columns=OUTLIER_COLUMNS) -> DataFrame:
    """Quartile fences per column and counts strictly outside them; rows are only counted."""
    keys = ["table_name", "column_name"]
    counts = distinct_value_counts(_long_numeric(frames, columns), keys, "value")
    fences = quantiles_from_counts(counts, keys, "value", [0.25, 0.75]).select(
        *keys, F.col("q_0").alias("q1"), F.col("q_1").alias("q3"))
    fences = fences.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lower", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper", F.col("q3") + 1.5 * F.col("iqr"))
    tallies = counts.join(fences.select(*keys, "lower", "upper"), keys).groupBy(*keys).agg(
        F.sum("c").alias("n"), F.sum(F.when(F.col("value") < F.col("lower"), F.col("c")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("value") > F.col("upper"), F.col("c")).otherwise(0)).alias("above"))
    return fences.join(tallies, keys).select(*keys, "n", "q1", "q3", "iqr", "lower", "upper", "below", "above")


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Zero-filled contingency table in long form (row_value, col_value, count).

    The zero fill pairs each seen row value with the list of seen column values;
    both are category domains, so the list is as small as the category set.
    """
    pairs = df.filter(F.col(row).isNotNull() & F.col(column).isNotNull()).select(
        F.col(row).cast("string").alias("row_value"), F.col(column).cast("string").alias("col_value"))
    counts = pairs.groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("n"))
    col_domain = counts.agg(F.array_sort(F.collect_set("col_value")).alias("cols"))
    grid = (counts.select("row_value").distinct().crossJoin(col_domain)
            .select("row_value", F.explode("cols").alias("col_value")))
    return grid.join(counts, ["row_value", "col_value"], "left").select(
        "row_value", "col_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))


def crosstab_tables(frames: dict[str, DataFrame], specs=CROSSTABS) -> DataFrame:
    return _union_all([crosstab(frames[t], r, c).select(F.lit(name).alias("crosstab"), "*")
                       for name, (t, r, c) in specs.items()])


# ---------------------------------------------------------------- correlation

def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson's r over n rows."""
    # The p-value function runs on every row, so its input must exist for r = 1 and -1, and for few rows, too.
    t = r * F.sqrt(F.greatest(n - 2, F.lit(0)) / F.greatest(1 - r * r, F.lit(1e-300)))
    return F.when(r.isNull(), F.lit(None)).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, (n - 2).cast("double")))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, r and a two-sided p-value over rows where both columns are non-NULL."""
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    agg = both.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                   F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    r = F.when((F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    return agg.select("n", r.alias("r")).select("n", "r", correlation_p_value(F.col("r"), F.col("n")).alias("p_value"))


def correlation_matrix(df: DataFrame, columns: list[str], min_n: int = 2) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair (one aggregate for all pairs)."""
    stats = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            ok = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(ok, F.col(a).cast("double"))
            xb = F.when(ok, F.col(b).cast("double"))
            stats += [F.count_if(ok).alias(f"n_{a}_{b}"), F.regr_sxx(xb, xa).alias(f"sxx_{a}_{b}"),
                      F.regr_syy(xb, xa).alias(f"syy_{a}_{b}"), F.regr_sxy(xb, xa).alias(f"sxy_{a}_{b}")]
    agg = df.agg(*stats)
    rows = []
    for a in columns:
        for b in columns:
            i, j = (a, b) if columns.index(a) <= columns.index(b) else (b, a)
            n, sxx, syy, sxy = (F.col(f"{s}_{i}_{j}") for s in ("n", "sxx", "syy", "sxy"))
            r = F.when((n >= min_n) & (sxx > 0) & (syy > 0),
                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("bigint").alias("n"),
                                 r.alias("r")))
    return agg.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


# ---------------------------------------------------------------- tests

def anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA F and upper-tail p over non-NULL groups and values."""
    base = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    per = base.groupBy(group).agg(F.count(F.lit(1)).alias("ng"), F.avg(value).alias("mg"),
                                  F.var_pop(value).alias("vg"))
    tot = per.agg(F.count(F.lit(1)).alias("groups"), F.sum("ng").alias("n"),
                  (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand"))
    ss = per.crossJoin(tot).groupBy("groups", "n").agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"))
    f = F.when((F.col("groups") >= 2) & (F.col("ssw") > 0) & (F.col("n") > F.col("groups")),
               (F.col("ssb") / (F.col("groups") - 1)) / (F.col("ssw") / (F.col("n") - F.col("groups"))))
    out = ss.select(F.col("groups").cast("bigint").alias("groups"), F.col("n").cast("bigint").alias("n"),
                    f.alias("f_stat"))
    empty = tot.filter(F.col("groups") == 0).select(F.lit(0).cast("bigint").alias("groups"),
                                                     F.lit(0).cast("bigint").alias("n"),
                                                     F.lit(None).cast("double").alias("f_stat"))
    return out.unionByName(empty).withColumn("p_value", F.when(F.col("f_stat").isNotNull(), f_upper_p(
        "f_stat", (F.col("groups") - 1).cast("double"), (F.col("n") - F.col("groups")).cast("double"))))


def chi_squared(df: DataFrame, row: str, column: str) -> DataFrame:
    """Chi-squared independence test on the zero-filled table (Yates at one degree of freedom).

    Without rows the statistic and its degrees of freedom are 0.
    """
    cells = crosstab(df, row, column)
    rows = cells.groupBy("row_value").agg(F.sum("count").alias("rt"))
    cols = cells.groupBy("col_value").agg(F.sum("count").alias("ct"))
    dims = rows.agg(F.count(F.lit(1)).alias("nr"), F.sum("rt").alias("grand")).crossJoin(
        cols.agg(F.count(F.lit(1)).alias("nc")))
    dof = (F.col("nr") - 1) * (F.col("nc") - 1)
    e = cells.join(rows, "row_value").join(cols, "col_value").crossJoin(dims) \
        .withColumn("expected", F.col("rt") * F.col("ct") / F.col("grand")) \
        .withColumn("dev", F.abs(F.col("count") - F.col("expected"))) \
        .withColumn("dev", F.when(dof == 1, F.greatest(F.col("dev") - 0.5, F.lit(0.0))).otherwise(F.col("dev")))
    stat = e.agg(F.sum(F.col("dev") ** 2 / F.col("expected")).alias("chi2"), F.max(dof).alias("dof"))
    return stat.select(F.coalesce("chi2", F.lit(0.0)).alias("chi2"), F.coalesce("dof", F.lit(0)).cast("bigint").alias("dof")).withColumn(
        "p_value", F.when(F.col("dof") > 0, chi2_upper_p("chi2", F.col("dof").cast("double"))))


def emotional_shift_test(sessions: DataFrame, before: str = "emotional_state_observed",
                         after: str = "emotional_state_end", scale: list[str] = EMOTION_SCALE) -> DataFrame:
    """Rank change from start to end of session, with a one-sample t-test against 0."""
    ladder = F.array(*[F.lit(s) for s in scale])

    def rank_of(c):
        return F.nullif(F.array_position(ladder, F.col(c)), F.lit(0))

    shifts = sessions.select((rank_of(after) - rank_of(before)).cast("double").alias("shift")) \
        .filter(F.col("shift").isNotNull())
    moments = shifts.agg(F.count(F.lit(1)).alias("n"), F.avg("shift").alias("mean_shift"),
                         F.stddev_samp("shift").alias("std_shift"))
    # Both sides are global aggregates of exactly one row.
    med = exact_quantiles(shifts, [], "shift", [0.5]).select(F.col("q_0").alias("median_shift"))
    out = moments.crossJoin(med)
    t = F.when((F.col("n") >= 2) & (F.col("std_shift") > 0),
               F.col("mean_shift") / (F.col("std_shift") / F.sqrt(F.col("n"))))
    return out.select("n", "mean_shift", "median_shift", "std_shift", t.alias("t_stat")).withColumn(
        "p_value", F.when(F.col("t_stat").isNotNull(),
                          t_two_sided_p("t_stat", (F.col("n") - 1).cast("double"))))


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Kruskal-Wallis H with mid-ranks and tie correction; chi-squared p with k - 1 dof."""
    base = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    # The only pass over the rows: counts per (value, group), checkpointed for the steps below.
    cells = distinct_value_counts(base.withColumnRenamed("v", "value"), ["g"], "value") \
        .withColumnRenamed("value", "v")
    per_value = cells.groupBy("v").agg(F.sum("c").alias("c"))
    ranks = mid_ranks(per_value, [], "v").select("v", "mid_rank", F.col("c").alias("t"))
    ties = ranks.agg(F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie_sum"))
    per_group = cells.join(ranks.select("v", "mid_rank"), "v").groupBy("g").agg(
        F.sum(F.col("c") * F.col("mid_rank")).alias("rg"), F.sum("c").alias("ng"))
    tot = per_group.agg(F.count(F.lit(1)).alias("groups"), F.sum("ng").alias("n"),
                        F.sum(F.col("rg") ** 2 / F.col("ng")).alias("s")).crossJoin(ties)
    nn = F.col("n").cast("double")
    h_raw = 12.0 / (nn * (nn + 1)) * F.col("s") - 3 * (nn + 1)
    corr = 1 - F.col("tie_sum") / (nn ** 3 - nn)
    h = F.when((F.col("groups") >= 2) & (corr > 0), h_raw / corr)
    return tot.select(F.col("groups").cast("bigint").alias("groups"), F.col("n").cast("bigint").alias("n"),
                      h.alias("h_stat")).withColumn(
        "p_value", F.when(F.col("h_stat").isNotNull(),
                          chi2_upper_p("h_stat", (F.col("groups") - 1).cast("double"))))


# ---------------------------------------------------------------- jobs

def _frames(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: t.get(n) for n in names}


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_frames(spark, root, PROFILED_CATEGORIES), PROFILED_CATEGORIES)


def flag_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_rates(_frames(spark, root, PROFILED_FLAGS), PROFILED_FLAGS)


def describe_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_columns(_frames(spark, root, DESCRIBED_COLUMNS))


def approx_describe_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_describe_columns(_frames(spark, root, DESCRIBED_COLUMNS))


def progress_by_education_level_job(spark: SparkSession, root: str) -> DataFrame:
    return progress_by_education_level(Tables(spark, root).education_records)


def engagement_by_platform_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_platform(Tables(spark, root).social_media_posts)


def crosstab_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_tables(_frames(spark, root, {t for t, _, _ in CROSSTABS.values()}))


def pearson_attendance_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return pearson(Tables(spark, root).education_records, "attendance_rate", "progress_percent")


def health_correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(Tables(spark, root).health_wellbeing_records, HEALTH_MATRIX_COLUMNS)


def anova_progress_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    return anova(Tables(spark, root).education_records, "education_level", "progress_percent")


def chi_squared_tests_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (chi_squared(t.incident_reports, "incident_type", "severity").select(F.lit("incident").alias("test"), "*")
            .unionByName(chi_squared(t.home_visitations, "family_cooperation_level", "visit_outcome")
                         .select(F.lit("visit").alias("test"), "*")))


def emotional_shift_test_job(spark: SparkSession, root: str) -> DataFrame:
    return emotional_shift_test(Tables(spark, root).process_recordings)


def kruskal_wallis_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return kruskal_wallis(Tables(spark, root).social_media_posts, "platform", "engagement_rate")


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers(_frames(spark, root, OUTLIER_COLUMNS))


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_frames(spark, root, DOMAIN_TABLES), by={"social_media_posts": "platform"})


def key_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    names = {c for c, _, _, _ in KEY_PAIRS} | {p for _, _, p, _ in KEY_PAIRS}
    return key_integrity(_frames(spark, root, names))


# ---------------------------------------------------------------- reference SQL (DuckDB) for the exact statistics

def _sql_long(columns: dict[str, list[str]], cast: str) -> str:
    parts = []
    for t, cols in columns.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS {cast}) AS value FROM {t}")
    return "\nUNION ALL ".join(parts)


VALUE_COUNTS_SQL = f"""
SELECT table_name, column_name, value, count(*) AS frequency FROM (
{_sql_long(PROFILED_CATEGORIES, 'VARCHAR')}
) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

FLAG_RATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c}) AS true_count, "
    f"count({c}) AS rows, CASE WHEN count({c}) > 0 THEN 100.0 * count(*) FILTER (WHERE {c}) / count({c}) END "
    f"AS pct_true FROM {t}"
    for t, cols in PROFILED_FLAGS.items() for c in cols)

DESCRIBE_COLUMNS_SQL = f"""
SELECT table_name, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_sql_long(DESCRIBED_COLUMNS, 'DOUBLE')}) WHERE value IS NOT NULL GROUP BY 1, 2
"""

PROGRESS_BY_EDUCATION_LEVEL_SQL = """
SELECT education_level, avg(progress_percent) AS mean, quantile_cont(progress_percent, 0.5) AS median,
       stddev_samp(progress_percent) AS std, count(progress_percent) AS count
FROM education_records WHERE education_level IS NOT NULL GROUP BY 1
"""

ENGAGEMENT_BY_PLATFORM_SQL = """
SELECT dimension, value, avg(engagement_rate) AS mean_rate, quantile_cont(engagement_rate, 0.5) AS median_rate,
       stddev_samp(engagement_rate) AS std_rate, count(engagement_rate) AS posts FROM (
  SELECT 'platform' AS dimension, platform AS value, engagement_rate FROM social_media_posts
  UNION ALL SELECT 'post_type', post_type, engagement_rate FROM social_media_posts
  UNION ALL SELECT 'content_topic', content_topic, engagement_rate FROM social_media_posts)
WHERE value IS NOT NULL GROUP BY 1, 2
"""

CROSSTAB_TABLES_SQL = "\nUNION ALL ".join(f"""
SELECT '{name}' AS crosstab, r.row_value, c.col_value, count(p.rv) AS count
FROM (SELECT DISTINCT {rc} AS row_value FROM {t} WHERE {rc} IS NOT NULL AND {cc} IS NOT NULL) r
CROSS JOIN (SELECT DISTINCT {cc} AS col_value FROM {t} WHERE {rc} IS NOT NULL AND {cc} IS NOT NULL) c
LEFT JOIN (SELECT {rc} AS rv, {cc} AS cv FROM {t}) p ON p.rv = r.row_value AND p.cv = c.col_value
GROUP BY 1, 2, 3""" for name, (t, rc, cc) in CROSSTABS.items())

HEALTH_CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
FROM health_wellbeing_records WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in HEALTH_MATRIX_COLUMNS for b in HEALTH_MATRIX_COLUMNS)

IQR_OUTLIERS_SQL = f"""
WITH v AS ({_sql_long(OUTLIER_COLUMNS, 'DOUBLE')}),
f AS (SELECT table_name, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT f.table_name, f.column_name, count(*) AS n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1)) AS below,
       count(*) FILTER (WHERE value > q3 + 1.5 * (q3 - q1)) AS above
FROM f JOIN v USING (table_name, column_name) WHERE value IS NOT NULL GROUP BY 1, 2, 4, 5
"""

KEY_INTEGRITY_SQL = "\nUNION ALL ".join(f"""
SELECT '{c}.{cc}' AS child, '{p}.{pk}' AS parent,
  (SELECT count(*) FROM (SELECT {pk} FROM {p} GROUP BY 1 HAVING count(*) > 1)) AS duplicate_parent_keys,
  count(*) AS child_keys, count(*) FILTER (WHERE hit) AS matched_keys,
  count(*) - count(*) FILTER (WHERE hit) AS orphan_keys,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hit) / count(*) END AS matched_share,
  count(*) FILTER (WHERE hit) AS parents_with_children,
  CASE WHEN count(*) FILTER (WHERE hit) > 0 THEN sum(n) FILTER (WHERE hit) / count(*) FILTER (WHERE hit) END
    AS mean_children
FROM (SELECT k.{cc} AS k, k.n, EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} = k.{cc}) AS hit
      FROM (SELECT {cc}, count(*) AS n FROM {c} WHERE {cc} IS NOT NULL GROUP BY 1) k)""" for c, cc, p, pk in KEY_PAIRS)


# ---------------------------------------------------------------- feature screening and the combined report

def target_correlations(frame: DataFrame, target: str, columns: list[str], k: int = 10,
                        min_n: int = 30) -> DataFrame:
    """Features ranked by |Pearson r| with the target (pairwise complete, at least ``min_n`` rows)."""
    long = _melt(frame, [target], columns, "double", "feature", "x").filter(
        F.col("x").isNotNull() & F.col(target).isNotNull())
    agg = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(target, "x").alias("sxx"),
                                      F.regr_syy(target, "x").alias("syy"), F.regr_sxy(target, "x").alias("sxy"))
    r = agg.filter((F.col("n") >= min_n) & (F.col("sxx") > 0) & (F.col("syy") > 0)).select(
        "feature", "n", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
        .alias("r"))
    return r.withColumn("abs_r", F.abs("r")).orderBy(F.col("abs_r").desc(), "feature").limit(k)


def target_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    from caseflow.plans.features import PROGRESS_NUMERIC, progress_frame
    return target_correlations(progress_frame(Tables(spark, root), "deployed"), "mean_progress", PROGRESS_NUMERIC)


def statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """All sections of the descriptive and inferential analysis as one long table (section, row as JSON)."""
    from caseflow.plans import reports as R

    t = Tables(spark, root)
    sections = {
        "safehouse_occupancy": R.occupancy(t.safehouses),
        "resident_categories": value_counts({"residents": t.residents}, {"residents": PROFILED_CATEGORIES["residents"]}),
        "resident_flags": flag_rates({"residents": t.residents}, {"residents": PROFILED_FLAGS["residents"]}),
        "risk_transition": crosstab(t.residents, "initial_risk_level", "current_risk_level"),
        "monthly_giving": R.monthly_monetary_stats(t.donations),
        "program_allocations": R.program_allocation_stats(t.donation_allocations),
        "top_donors": R.top_donors(t.donations),
        "education_describe": describe_columns({"education_records": t.education_records},
                                               {"education_records": DESCRIBED_COLUMNS["education_records"]}),
        "progress_by_level": progress_by_education_level(t.education_records),
        "attendance_progress_correlation": pearson(t.education_records, "attendance_rate", "progress_percent"),
        "progress_anova": anova(t.education_records, "education_level", "progress_percent"),
        "health_describe": describe_columns({"health_wellbeing_records": t.health_wellbeing_records},
                                            {"health_wellbeing_records":
                                             DESCRIBED_COLUMNS["health_wellbeing_records"]}),
        "health_correlations": correlation_matrix(t.health_wellbeing_records, HEALTH_MATRIX_COLUMNS),
        "monthly_health": R.monthly_health_scores(t.health_wellbeing_records),
        "incident_independence": chi_squared(t.incident_reports, "incident_type", "severity"),
        "emotional_shift": emotional_shift_test(t.process_recordings),
        "visit_independence": chi_squared(t.home_visitations, "family_cooperation_level", "visit_outcome"),
        "engagement_by_platform": engagement_by_platform(t.social_media_posts),
        "engagement_kruskal_wallis": kruskal_wallis(t.social_media_posts, "platform", "engagement_rate"),
        "referrals_by_call_to_action": R.referrals_by_call_to_action(t.social_media_posts),
    }
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*[F.col(c) for c in df.columns]))
                       .alias("row")) for name, df in sections.items()]
    return _union_all(parts)


def statistics_report_job(spark: SparkSession, root: str) -> DataFrame:
    return statistics_report(spark, root)
