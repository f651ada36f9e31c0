"""Filtering web captures by dated host lists.

A list changes over time. Each entry holds from its date until the next entry for
the same host, and a capture is judged by the entries that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import settled


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`page_id`, `host`, `entry_host`, `listed_on` and `blocked` of every capture.

    `captures` has `page_id` (unique), `url` and `fetched_on` (date); `entries` has
    `host`, `listed_on` (date) and `action` (`block` or `allow`). An entry covers its
    host and all hosts below it; the longest host decides, and of entries of one day
    `block`. Without an entry, a date or a readable host, a capture is not blocked.

    Entries and captures meet by host and month, so neither a busy host nor a long
    history gathers in one place.
    """
    by_host = Window.partitionBy("entry_host").orderBy("listed_on")
    held = (
        entries.where("host is not null and listed_on is not null")
        .groupBy(F.lower("host").alias("entry_host"), "listed_on").agg(F.min(F.col("action") != "block").alias("allow"))
        .withColumn("until", F.lead("listed_on").over(by_host))
    )
    last = captures.agg(F.max("fetched_on").alias("last"))
    months = F.sequence(F.trunc("listed_on", "month"), F.trunc(F.greatest(F.coalesce("until", "last"), "listed_on"), "month"), F.expr("interval 1 month"))
    held = held.join(F.broadcast(last), F.lit(True), "left").select("entry_host", "listed_on", "until", "allow", F.explode(months).alias("month"))
    held = settled(held, "listed-hosts")  # so that the captures below a busy domain can be dealt out in the join
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    seen = captures.select("page_id", "fetched_on", host.alias("host"))
    match = (
        seen.select("page_id", "fetched_on", F.trunc("fetched_on", "month").alias("month"), F.explode(above).alias("entry_host"))
        .join(held, ["entry_host", "month"])
        .where("fetched_on >= listed_on and (until is null or fetched_on < until)")
        .groupBy("page_id").agg(F.max(F.struct(F.length("entry_host"), "entry_host", "listed_on", "allow")).alias("entry"))
    )
    return seen.join(match, "page_id", "left").select(
        "page_id", "host", "entry.entry_host", "entry.listed_on", F.coalesce(~F.col("entry.allow"), F.lit(False)).alias("blocked")
    )
