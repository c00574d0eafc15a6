"""Reports over the message log: what customers wrote about, and how many of them wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.time_joins import join_last_before
from tablekit.session import fresh_folder
from tablekit.sources.tables import load

# Size of a monthly summary as a power of two; its estimates are off by 0.8 % on average.
SKETCH_SIZE = 14


def chat_last_orders(messages: DataFrame) -> DataFrame:
    """Every ``shop.chat`` message with the ``shop.orders`` message its customer had sent last by then.

    Only timestamps decide; ties go to the greater partition, then the greater offset. Redelivered
    messages count once. Messages without a key have no customer and so no order.
    """
    distinct = messages.dropDuplicates(["topic", "partition", "offset"])
    orders, chats = (distinct.where(F.col("topic") == topic).drop("topic") for topic in ("shop.orders", "shop.chat"))
    return join_last_before(chats, orders, "key", "timestamp", ["partition", "offset"], "last").select(
        "partition", "offset", "timestamp", F.col("key").cast("string").alias("customer"),
        F.col("value").cast("string").alias("message"), F.col("last.partition").alias("order_partition"),
        F.col("last.offset").alias("order_offset"), F.col("last.timestamp").alias("ordered_at"),
        F.col("last.value").cast("string").alias("order_text"))


def summarize_month(messages: DataFrame, summaries: str) -> None:
    """Add a summary of its customers to the folder ``summaries`` for each month of ``messages``.

    Call it with the whole months that are new; the summaries of other months stay as they are.
    """
    (messages.where("key IS NOT NULL")
     .groupBy(F.date_trunc("month", "timestamp").cast("timestamp_ntz").alias("month"))
     .agg(F.hll_sketch_agg("key", SKETCH_SIZE).alias("customers")).write.mode("append").parquet(summaries))


def active_customers(spark: SparkSession, summaries: str) -> DataFrame:
    """``(period_type, period, customers)`` per month, quarter and year and overall, from summaries alone.

    ``customers`` estimates how many different keys wrote; each counts once in every period.
    """
    months = spark.read.schema("month TIMESTAMP_NTZ, customers BINARY").parquet(summaries)
    year = F.date_format("month", "yyyy")
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), name.alias("period")) for kind, name in (
        ("month", F.date_format("month", "yyyy-MM")), ("quarter", F.concat(year, F.lit("-Q"), F.quarter("month"))),
        ("year", year), ("all", F.lit("all")))])
    return (months.select("customers", F.inline(periods)).groupBy("period_type", "period")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))


def chat_last_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return chat_last_orders(load(spark, folder, "broker_messages"))


def active_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    summaries = fresh_folder(spark, "customer-summaries")
    summarize_month(load(spark, folder, "broker_messages"), summaries)
    return active_customers(spark, summaries)


CHAT_LAST_ORDERS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM broker_messages),
o AS (SELECT * FROM m WHERE topic = 'shop.orders' AND key IS NOT NULL),
best AS (
  SELECT c.partition, c."offset", max({'t': o.timestamp, 'p': o.partition, 'o': o."offset"}) AS b
  FROM m c JOIN o ON o.key = c.key AND o.timestamp <= c.timestamp WHERE c.topic = 'shop.chat' GROUP BY ALL)
SELECT c.partition, c."offset", c.timestamp, decode(c.key) AS customer, decode(c.value) AS message,
       o.partition AS order_partition, o."offset" AS order_offset, o.timestamp AS ordered_at,
       decode(o.value) AS order_text
FROM m c LEFT JOIN best ON best.partition = c.partition AND best."offset" = c."offset"
LEFT JOIN o ON o.partition = best.b.p AND o."offset" = best.b.o
WHERE c.topic = 'shop.chat'
"""
