import os

from caseflow.plans.reports import monthly_monetary_stats, post_attribution
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables
from caseflow.streaming import giving
from tests.oracle import _norm


def _rows(df):
    return sorted(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_monthly_giving_survives_restart_and_redelivery(spark, root, tmp_path):
    gifts = Tables(spark, root).donations
    source = str(tmp_path / "landing")
    os.makedirs(source)
    first, second = gifts.randomSplit([0.6, 0.4], seed=5)
    _land(first, source, "batch1")
    q = giving.run_monthly_giving(spark, source + "/*", str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    # The second delivery repeats part of the first (a resend) and brings the rest, back-dated rows included.
    _land(second.unionByName(first.limit(50)), source, "batch2")
    q = giving.run_monthly_giving(spark, source + "/*", str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = SnapshotStore(spark, str(tmp_path / "out")).read("monthly_giving")
    assert _rows(got) == _rows(monthly_monetary_stats(gifts))


def test_a_batch_whose_commit_was_lost_is_replayed(spark, root, tmp_path):
    gifts = Tables(spark, root).donations
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    os.makedirs(source)
    for name, part in zip("ab", gifts.randomSplit([0.5, 0.5], seed=3), strict=True):
        _land(part, source, name)
        giving.run_monthly_giving(spark, source + "/*", out, checkpoint).awaitTermination()
    # The table of the last batch is written, but the stream stopped before it noted so.
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    giving.run_monthly_giving(spark, source + "/*", out, checkpoint).awaitTermination()
    assert _rows(SnapshotStore(spark, out).read("monthly_giving")) == _rows(monthly_monetary_stats(gifts))
    # A stream that starts over with a new checkpoint doesn't count on top of the old table.
    giving.run_monthly_giving(spark, source + "/*", out, checkpoint + "-new").awaitTermination()
    assert _rows(SnapshotStore(spark, out).read("monthly_giving")) == _rows(monthly_monetary_stats(gifts))


def test_post_attribution_stream_equals_batch(spark, root, tmp_path):
    t = Tables(spark, root)
    source = str(tmp_path / "landing")
    os.makedirs(source)
    first, second = t.donations.randomSplit([0.5, 0.5], seed=9)
    _land(first, source, "a")
    giving.run_post_attribution(spark, source + "/*", str(tmp_path / "out"),
                                str(tmp_path / "ckpt")).awaitTermination()
    _land(second.unionByName(first.limit(30)), source, "b")
    giving.run_post_attribution(spark, source + "/*", str(tmp_path / "out"),
                                str(tmp_path / "ckpt")).awaitTermination()
    got = giving.current_attribution(spark, str(tmp_path / "out"), t.social_media_posts)
    assert _rows(got) == _rows(post_attribution(t.social_media_posts, t.donations))


def test_stream_jobs_over_the_table(spark, root):
    t = Tables(spark, root)
    assert _rows(giving.stream_monthly_giving_job(spark, root)) == _rows(monthly_monetary_stats(t.donations))
    assert _rows(giving.stream_post_attribution_job(spark, root)) == _rows(
        post_attribution(t.social_media_posts, t.donations))
