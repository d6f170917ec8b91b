"""Streaming ingestion of raw capture files, and alerts about urls that fall silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotemill.operators.silences import MAX_SILENCE, silences
from quotemill.plans import snapshots as snap
from quotemill.sources.captures import read_captures
from quotemill.streaming.jobs import REFRESH_INTERVAL, StreamPaths, page_stream, start, versions, write_base, write_version

ALERT_KEY = ["url", "silent_since"]


def ingest_captures(spark: SparkSession, paths: StreamPaths, trigger_once: bool = True, max_files_per_trigger: int | None = None):
    """Start to move arriving capture files into ``<output>/pages``, and damaged captures into ``<output>/quarantine``.

    Each batch has a partition ``version`` of its own in both tables, which it replaces when it
    is repeated after a restart.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.where("not damaged"), f"{paths.output}/pages", batch_id)
        write_version(batch.where("damaged"), f"{paths.output}/quarantine", batch_id)

    writer = read_captures(reader, paths.source).writeStream.foreachBatch(each).option("checkpointLocation", paths.checkpoint)
    return start(writer, trigger_once, REFRESH_INTERVAL)


def silence_alerts(
    spark: SparkSession, paths: StreamPaths, watch: list[str], longest: dt.timedelta = MAX_SILENCE, trigger_once: bool = True, max_files_per_trigger: int | None = 1
):
    """Start to raise alerts for urls that give no good page for longer than ``longest``.

    ``<output>/pages`` keeps a short row for every page.  Each batch adds to ``<output>/alerts`` what it
    changed: alerts raised, closed or corrected by late pages, and those that late pages made void
    (``void``).  A silence is measured by the newest page of any url, so it needs no page of its own.
    Pages that earlier batches brought are not parsed again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        known = versions(spark, f"{paths.output}/pages", batch_id)
        again = None if known is None else known.select("page_id").join(batch.select("page_id"), "page_id", "left_semi").persist()
        # Counted first, so that Spark knows the size and joins pages where they are read if it is small.
        fresh = batch.join(again, "page_id", "left_anti") if again is not None and again.count() else batch
        frame = snap.package_pages(snap.parsed_pages(fresh), watch)
        write_version(frame.select("url", "page_id", "fetched_at", snap.package_status().alias("status")), f"{paths.output}/pages", batch_id)
        if again is not None:
            again.unpersist()
        seen = versions(spark, f"{paths.output}/pages", batch_id + 1)
        if seen is None:
            return
        found = silences(seen.drop("version").dropDuplicates(["page_id"]), longest)
        values = [c for c in found.columns if c not in ALERT_KEY]
        found = found.select(*ALERT_KEY, F.struct(*values).alias("now"))
        before = versions(spark, f"{paths.output}/alerts", batch_id)
        if before is None:
            found = found.withColumn("before", F.lit(None).cast(found.schema["now"].dataType))
        else:
            held = newest_alerts(before).where("not void").select(*ALERT_KEY, F.struct(*values).alias("before"))
            found = found.join(held, ALERT_KEY, "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
        found = found.select(*ALERT_KEY, F.col("now").isNull().alias("void"), F.coalesce("now", "before").alias("alert")).select(*ALERT_KEY, "alert.*", "void")
        write_version(found, f"{paths.output}/alerts", batch_id)
        write_base(spark, f"{paths.output}/alerts", batch_id, newest_alerts)

    writer = page_stream(spark, paths.source, max_files_per_trigger).writeStream.foreachBatch(each).option("checkpointLocation", paths.checkpoint)
    return start(writer, trigger_once, REFRESH_INTERVAL)


def newest_alerts(state: DataFrame) -> DataFrame:
    newest = Window.partitionBy(*ALERT_KEY).orderBy(F.desc("version"))
    return state.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def current_alerts(spark: SparkSession, output: str) -> DataFrame | None:
    """The alerts that hold; None before the first one."""
    state = versions(spark, f"{output}/alerts")
    return None if state is None else newest_alerts(state).where("not void").drop("version", "void")
