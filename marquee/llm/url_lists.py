"""Allow and block lists as they stood when each page was fetched.

Lists change: an entry is added on one date, dropped on another, perhaps
added again.  Its dated changes become intervals in which it holds, and every
capture is judged by the entries that held at its own fetch time, so a rerun
over old captures gives the old answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str) -> Column:
    """Host of an address in lower case, without user, port and final dot; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?=[/?#:]|$)", 1)
    return F.when(host != "", host)


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries hold: ``host``, ``action``, ``since``, ``until``.

    ``changes`` has ``host``, ``action`` (``block`` or ``allow``), ``changed``
    (a time) and ``listed`` (false where the entry is dropped).  An interval
    starts at its change and ends before the next one; the last is open.  Of
    changes at the same time, listing counts.  Changes without a host, action
    or time are left out; a null ``listed`` drops the entry.
    """
    known = changes.where("host is not null and action is not null and changed is not null")
    clean = known.select(F.rtrim(F.lower("host"), F.lit(".")).alias("host"), F.lower("action").alias("action"), "changed", F.coalesce("listed", F.lit(False)).alias("listed"))
    clean = clean.groupBy("host", "action", "changed").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("host", "action").orderBy("changed")
    return clean.withColumn("until", F.lead("changed").over(following)).where("listed").select("host", "action", F.col("changed").alias("since"), "until")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """The captures' ``page_id``, ``url`` and ``fetched`` with what the lists said then.

    An entry covers its host and all hosts below it.  The entry with the
    longest host decides, ``allow`` before ``block`` among equals.  New
    columns: ``decided_by`` (the entry's host, null without any),
    ``since`` (when it was listed) and ``blocked``.  Captures without a host
    or fetch time match no entry.  Repeated rows give one row.
    """
    labels = F.split(url_host("url"), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    named = captures.select("page_id", "url", "fetched", F.explode(F.when(url_host("url").isNotNull(), suffixes)).alias("host"))
    valid = (F.col("fetched") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    rank = F.struct(F.length("host").alias("length"), (F.col("action") == "allow").alias("allowed"), F.col("host"), F.col("since"))
    met = named.join(entry_intervals(changes), "host").where(valid).groupBy("page_id", "url", "fetched").agg(F.max(rank).alias("entry"))
    once = captures.select("page_id", "url", "fetched").distinct()
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in ("page_id", "url", "fetched")]
    joined = once.alias("c").join(met.alias("m"), same[0] & same[1] & same[2], "left")
    return joined.select("c.page_id", "c.url", "c.fetched", F.col("m.entry.host").alias("decided_by"), F.col("m.entry.since").alias("since"),
                         F.coalesce(~F.col("m.entry.allowed"), F.lit(False)).alias("blocked"))
