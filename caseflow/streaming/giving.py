"""Streaming jobs over arriving gifts: monthly monetary totals and per-post attribution.

Gifts are read as a file stream. Each gift is counted once per donation_id:
the de-duplication and the running aggregates live in the streaming state
store (RocksDB, checkpointed), so a restart resumes exactly where the last
committed micro-batch ended. No watermark is set, because back-dated gifts
must count in their own month however late they arrive.

Each micro-batch emits only the keys it changed (update mode). The sink puts them
over the rows that the batch before left and commits the result as a new version of
the table, marked with the stream's id and the batch's number. A batch that is
replayed after a crash starts from the same earlier version, so it gives the same
table again. A stream with a new checkpoint counts all gifts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.session import lasting_path
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def gift_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of gift rows from Parquet files landing under ``source``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def monthly_giving_updates(gifts: DataFrame) -> DataFrame:
    """Running monthly monetary totals; each donation_id counts once."""
    monetary = gifts.filter(F.col("donation_type") == "Monetary") \
        .select("donation_id", "donation_date", "amount").dropDuplicates(["donation_id"])
    return (monetary.groupBy(F.trunc("donation_date", "month").alias("month"))
            .agg(F.sum("amount").alias("_s"), F.count("amount").alias("gift_count"))
            .select("month",
                    F.coalesce(F.col("_s"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total"),
                    "gift_count",
                    F.when(F.col("gift_count") > 0, F.col("_s").cast("double") / F.col("gift_count"))
                    .alias("mean_amount")))


def post_attribution_updates(gifts: DataFrame) -> DataFrame:
    """Running referred-gift figures per referring post; each donation_id counts once."""
    referred = gifts.filter(F.col("referral_post_id").isNotNull()) \
        .select("donation_id", "referral_post_id", "estimated_value", "donation_date") \
        .dropDuplicates(["donation_id"])
    return referred.groupBy(F.col("referral_post_id").alias("post_id")).agg(
        F.count(F.lit(1)).alias("referred_gifts"),
        F.sum(F.coalesce(F.col("estimated_value"), F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)")
        .alias("referred_value"),
        F.min("donation_date").alias("first_gift_date"))


def _version_before(store: SnapshotStore, stream: str, batch_id: int) -> str | None:
    """The version that the stream's batch before ``batch_id`` committed last."""
    if store.latest_version() is None:
        return None
    batch = F.get_json_object("value", "$.batch_id").cast("bigint")
    earlier = store.commits().where((F.get_json_object("value", "$.stream") == stream) & (batch < batch_id))
    return earlier.agg(F.max_by("version", F.struct(batch, "version"))).collect()[0][0]


def _upsert_sink(store: SnapshotStore, table: str, key: str):
    """foreachBatch function: commit the table with the batch's rows in place of earlier ones."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        before = _version_before(store, stream, batch_id)
        rows = batch.withColumn("_turn", F.lit(1))
        if before is not None:
            rows = rows.unionByName(store.read(table, before).withColumn("_turn", F.lit(0)))
        merged = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*batch.columns), "_turn").alias("_row"))
        store.commit({table: merged.select("_row.*")}, {"stream": stream, "batch_id": batch_id})

    return sink


def run_monthly_giving(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every gift file available now, then stop (rerun later to pick up new files)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    store = SnapshotStore(spark, out)
    updates = monthly_giving_updates(gift_stream(spark, source, max_files_per_trigger))
    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_sink(store, "monthly_giving", "month"))
            .trigger(availableNow=True).start())


def run_post_attribution(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the figures of every referring post current; ``current_attribution`` reads them."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    updates = post_attribution_updates(gift_stream(spark, source, max_files_per_trigger))
    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_sink(SnapshotStore(spark, out), "post_attribution", "post_id"))
            .trigger(availableNow=True).start())


def current_attribution(spark: SparkSession, out: str, posts: DataFrame) -> DataFrame:
    """One row per known post; posts without gifts show 0, 0, NULL, false."""
    figures = SnapshotStore(spark, out).read("post_attribution")
    gifts = F.coalesce("referred_gifts", F.lit(0)).cast("bigint")
    return posts.select("post_id").distinct().join(figures, "post_id", "left").select(
        "post_id", gifts.alias("referred_gifts"),
        F.coalesce("referred_value", F.lit(0)).cast("decimal(28,2)").alias("referred_value"),
        "first_gift_date", (gifts > 0).alias("has_referred_gift"))


def stream_monthly_giving_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream new files of the donations table through the monthly totals and return the current table."""
    base = lasting_path(spark, root, "monthly-giving")
    run_monthly_giving(spark, f"{root.rstrip('/')}/donations.parquet*", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return SnapshotStore(spark, f"{base}/out").read("monthly_giving")


def stream_post_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream new files of the donations table through the attribution and return every post's figures."""
    base = lasting_path(spark, root, "post-attribution")
    run_post_attribution(spark, f"{root.rstrip('/')}/donations.parquet*", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return current_attribution(spark, f"{base}/out", read_table(spark, root, "social_media_posts"))
