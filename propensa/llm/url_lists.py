"""Dated URL lists: was a page on a list when it was fetched?

List entries are added and removed over time. They become validity intervals, and the intervals that
concern one host are laid out as a timeline without overlaps. Each capture then meets exactly one
stretch of its host's timeline, the one that its fetch time lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
START = "1900-01-01 00:00:00"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; null if it has none."""
    authority = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:[0-9]*)?$", "")
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and every domain above it: a.b.org gives a.b.org, b.org and org."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """Validity of list entries: `list`, `kind`, `domain`, `valid_from`, `valid_to` (exclusive, null: still valid).

    Takes `list`, `kind` (block or allow), `domain`, `listed` (true: added, false: removed) and `at`.
    Of several entries at one time the addition holds. Entries that change nothing are merged, and
    entries without a domain or a time are left out.
    """
    changes = entries.where("domain is not null and at is not null").groupBy("list", "kind", F.lower("domain").alias("domain"), "at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "kind", "domain").orderBy("at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return turns.withColumn("valid_to", F.lead("at").over(order)).where("listed").select("list", "kind", "domain", F.col("at").alias("valid_from"), "valid_to")


def timelines(hosts: DataFrame, valid: DataFrame) -> DataFrame:
    """Per host, stretches of time with the number of blocking and allowing entries: `host`, `since`, `until`, `blocks`, `allows`."""
    named = hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
    applied = named.join(valid, "domain")
    step = lambda at, by: F.struct(F.col(at).alias("since"), F.lit(by).alias("by"))
    changes = applied.select("host", "kind", F.explode(F.array(step("valid_from", 1), step("valid_to", -1))).alias("step")).where("step.since is not null")
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("step.by")).otherwise(0))
    by_time = changes.groupBy("host", F.col("step.since").alias("since")).agg(total(BLOCK).alias("blocks"), total(ALLOW).alias("allows"))
    start = applied.select("host").distinct().select("host", F.lit(START).cast("timestamp").alias("since"), F.lit(0).cast("long").alias("blocks"), F.lit(0).cast("long").alias("allows"))
    order = Window.partitionBy("host").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return by_time.union(start).select("host", "since", F.lead("since").over(order).alias("until"), F.sum("blocks").over(so_far).alias("blocks"), F.sum("allows").over(so_far).alias("allows"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with `host`, `blocks`, `allows` (entries active at its fetch time) and `blocked`.

    Takes captures with `page_id`, `url` and `fetched_at`. An entry for a domain covers all hosts under
    it. A capture is blocked if a blocking entry is active and no allowing one. Captures without a
    host or a fetch time meet no entry. Repeated rows each give a row.
    """
    pages = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    lines = timelines(pages.where("host is not null").select("host").distinct(), intervals(entries)).withColumnRenamed("host", "line_host")
    active = (F.col("host") == F.col("line_host")) & (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = pages.join(lines, active, "left")
    blocks, allows = (F.coalesce(c, F.lit(0)).alias(c) for c in ("blocks", "allows"))
    blocked = (F.coalesce("blocks", F.lit(0)) > 0) & (F.coalesce("allows", F.lit(0)) == 0)
    return found.select("page_id", "url", "fetched_at", "host", blocks, allows, blocked.alias("blocked"))
