"""Filtering of web captures by host lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 16


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; empty when there is none."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.regexp_replace(host, r"\.$", ""))


def host_and_parents(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into the times for which each entry was listed.

    ``changes`` has ``domain, category, changed_at, listed``. An entry is listed
    from a change with ``listed`` true until its next change with ``listed`` false;
    repeated changes don't start a new interval, and of several changes at one time
    a removal wins. Returns ``domain, category, valid_from, valid_to``, open at the
    end (null) for entries still listed. Rows with a null domain, time or
    ``listed`` are skipped; a null category is a category of its own.
    """
    entry = ["domain", "category"]
    over_time = Window.partitionBy(*entry).orderBy("changed_at")
    states = (
        changes.where("domain is not null and changed_at is not null and listed is not null")
        .withColumn("domain", F.lower("domain"))
        .groupBy(*entry, "changed_at")
        .agg(F.min("listed").alias("listed"))
        .withColumn("before", F.lag("listed", 1, False).over(over_time))
        .where("listed != before")
    )
    return (
        states.withColumn("valid_to", F.lead("changed_at").over(over_time))
        .where("listed")
        .select(*entry, F.col("changed_at").alias("valid_from"), "valid_to")
    )


def _part(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_PARTS)).cast("int")


def _in_all_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))


def match_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Evaluate every capture against the list entries active when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``; one row per capture comes back with
    ``page_id, fetched_at, host, blocked`` and, of the active entries on its host or
    a parent domain, the most specific one (then the first category):
    ``domain, category, valid_from, valid_to``. The start of an interval counts,
    its end does not. Captures without a host or a fetch time are not blocked.
    A page may be captured several times, and its id may be null: only host and
    fetch time decide.

    Each distinct host is matched with the lists once, with one row for all intervals
    of a domain, and the captures then meet at most one row on their host. Both joins
    also split their keys in ``_PARTS``, for which the list's side is repeated: a
    top-level domain or a host may hold a large share of all rows.
    """
    histories = intervals.groupBy("domain").agg(
        F.collect_list(F.struct("category", "valid_from", "valid_to")).alias("history")
    )
    hosts = captures.select("page_id", "fetched_at", url_host(F.col("url")).alias("host"))
    levels = hosts.select("host").distinct().select("host", F.explode(host_and_parents(F.col("host"))).alias("domain"))
    listed = (
        levels.withColumn("part", _part("host")).join(_in_all_parts(histories), ["domain", "part"])
        .groupBy("host").agg(F.collect_list(F.struct("domain", "history")).alias("lists"))  # at most one per level
    )
    active = lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"]))
    entries = F.transform("lists", lambda d: F.struct(
        (-F.length(d["domain"])).alias("shortness"), d["domain"].alias("domain"), F.array_min(F.filter(d["history"], active)).alias("entry")
    ))
    found = F.array_min(F.filter(entries, lambda e: e["entry"].isNotNull()))
    met = hosts.withColumn("part", _part("fetched_at")).join(_in_all_parts(listed), ["host", "part"], "left").withColumn("found", found)
    return met.select(
        "page_id", "fetched_at", "host", F.col("found").isNotNull().alias("blocked"),
        "found.domain", "found.entry.category", "found.entry.valid_from", "found.entry.valid_to",
    )
