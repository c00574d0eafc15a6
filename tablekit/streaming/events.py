"""Live jobs over user events: visits per user, and purchases matched with the clicks before them.

Both keep event-time state that a watermark closes. ``delay`` says how late an event may arrive after
younger ones; a result is delivered once no event in time can change it, and its state is dropped.
Results go to Spark's file sink, whose commit log neither loses nor repeats a row across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VISIT_GAP = "30 minutes"
CLICK_SPAN = "24 hours"
DELAY = "10 minutes"

VISITS = "user_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, events BIGINT, purchases BIGINT"
PURCHASE_CLICKS = ("user_id BIGINT, purchase_id BIGINT, purchased_at TIMESTAMP_NTZ, click_id BIGINT, "
                   "clicked_at TIMESTAMP_NTZ")


def deliver(rows: DataFrame, out: str, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Append ``rows`` to the folder ``out``: what is available now, or every ``interval`` from now on."""
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def usable_events(events: DataFrame, delay: str) -> DataFrame:
    """Events with a user and a time, which becomes the stream's event time."""
    # Watermarks need a column with a time zone; the session's zone is used both ways.
    return (events.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", delay)
            .where("ts IS NOT NULL AND user_id IS NOT NULL"))


def local(time: str) -> Column:
    return F.col(time).cast("timestamp_ntz")


def user_visits(events: DataFrame, out: str, checkpoint: str, gap: str = VISIT_GAP, delay: str = DELAY,
                interval: str | None = None) -> StreamingQuery:
    """Write one row of ``VISITS`` per visit of a stream ``events`` (event_id, user_id, ts, event_type).

    Events of a user belong together while each follows the one before by ``gap`` or less. A visit is
    delivered once the stream is ``gap`` and ``delay`` past its last event. Redelivered events count once.
    """
    distinct = usable_events(events, delay).dropDuplicates(["event_id", "user_id", "ts", "event_type"])
    visits = (distinct.groupBy("user_id", F.session_window("ts", gap).alias("visit"))
              .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("event_type") == "purchase").alias("purchases")))
    return deliver(visits.select("user_id", local("started_at").alias("started_at"), local("ended_at").alias("ended_at"),
                                 "events", "purchases"), out, checkpoint, interval)


def purchase_clicks(purchases: DataFrame, clicks: DataFrame, out: str, checkpoint: str, span: str = CLICK_SPAN,
                    delay: str = DELAY, interval: str | None = None) -> StreamingQuery:
    """Write a row of ``PURCHASE_CLICKS`` per purchase and click of the same user at most ``span`` before it.

    Both streams have the columns event_id, user_id and ts. A purchase that no click precedes is
    delivered with nulls once none can arrive in time. Clicks are kept for ``span`` and ``delay``.
    """
    def side(events: DataFrame, event_id: str, at: str) -> DataFrame:
        return (usable_events(events, delay).dropDuplicates(["event_id", "user_id", "ts"])
                .select(F.col("user_id").alias(f"{event_id}_user"), F.col("event_id").alias(event_id),
                        F.col("ts").alias(at)))

    bought, clicked = side(purchases, "purchase_id", "purchased_at"), side(clicks, "click_id", "clicked_at")
    matched = bought.join(clicked, F.expr(f"""
        purchase_id_user = click_id_user AND clicked_at <= purchased_at
        AND clicked_at >= purchased_at - INTERVAL {span}"""), "left")
    return deliver(matched.select(F.col("purchase_id_user").alias("user_id"), "purchase_id",
                                  local("purchased_at").alias("purchased_at"), "click_id",
                                  local("clicked_at").alias("clicked_at")), out, checkpoint, interval)


def read_delivered(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows that a query has delivered to ``out`` so far."""
    return spark.read.schema(schema).parquet(out)
