"""Filtering captures of web pages by dated domain lists.

A list changes over time: an entry of a day lists a domain under a category or takes it
off.  Each entry holds until the domain's next one of that category, and a capture is judged by the entries that
held when it was fetched.  An entry for a domain covers all its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.llm.common import saved, side


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and all domains above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``since``, ``until``: when each domain is listed.

    ``entries`` has ``domain``, ``entry_time``, ``category`` and ``listed``.  An entry that isn't ``listed``
    (false or null) ends the listing under its category, or under all if it names none.  Of entries
    at the same time, one that lists wins.  Entries without domain or time are ignored."""
    clean = entries.where("domain is not null and entry_time is not null").select(
        F.lower("domain").alias("domain"), "entry_time", "category", F.coalesce("listed", F.lit(False)).alias("on"))
    latest_first = [F.desc("entry_time"), F.desc("on")]
    own = F.min("entry_time").over(Window.partitionBy("domain", "category").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1))
    ends_all = F.when(F.col("category").isNull() & ~F.col("on"), F.col("entry_time"))
    every = F.min(ends_all).over(Window.partitionBy("domain").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1))
    return clean.distinct().withColumn("until", F.least(own, every)).where("on").select(
        "domain", "category", F.col("entry_time").alias("since"), "until")


def judge_captures(spark: SparkSession, captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Every row of ``captures`` with ``host``, ``blocked``, ``matched_domain`` and ``category``.

    ``blocked`` is true if the host or a domain above it was listed when the page was fetched;
    the longest such domain is ``matched_domain``, and of its categories then the one listed last
    is ``category`` (at the same time, the last by name).  A capture without a host or a time isn't blocked.
    Columns of ``captures`` with one of the four names are replaced.
    """
    captures = captures.drop("host", "blocked", "matched_domain", "category").withColumn("host", host_of(F.col(url)))
    hosts = captures.select("host").where("host is not null").distinct().withColumn("domain", F.explode(domains_of(F.col("host"))))
    # one row for each host that any entry covers, however many captures it has
    rules = hosts.join(intervals(entries), "domain").groupBy(F.col("host").alias("_host")).agg(
        F.collect_list(F.struct(F.length("domain").alias("order"), "domain", "since", "category", "until")).alias("_rules"))
    rules = saved(spark, rules, "host-rules")
    held = lambda r: (r["since"] <= F.col(fetched)) & (r["until"].isNull() | (F.col(fetched) < r["until"]))
    judged = captures.join(side(rules, 500_000), F.col("host") == F.col("_host"), "left").withColumn(
        "_rule", F.array_max(F.filter("_rules", held)))
    return judged.withColumns({
        "blocked": F.col("_rule").isNotNull(), "matched_domain": F.col("_rule.domain"), "category": F.col("_rule.category"),
    }).drop("_host", "_rules", "_rule")
