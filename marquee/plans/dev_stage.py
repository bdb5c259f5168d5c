"""A development stage of the lake with production rows but without its customers' emails and names.

Every email and name becomes a keyed hash (HMAC-SHA-256) of itself.  Equal
emails stay equal in all tables, so joins and reports work as in production,
and only who holds the secret can tell which pseudonym an email has.  The hash
is made of SQL functions; a key derived from the secret is therefore part of the query plans, so keep
logs of them as safe as the secret.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import ENTITIES, lake_schema
from marquee.session import work_dir
from marquee.sources.lake import publish_together, read_snapshot, snapshot_path
from marquee.sources.tables import read_table

#: Domain of all pseudonymous emails; no mail is ever delivered there.
DOMAIN = "@pseudonym.invalid"
#: Tables with customers, and what their rows are counted as.
COUNTED = {"usuarios": "signups", "ordenes": "orders", "reservas": "reservations"}


def keyed_hash(text: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a text as hexadecimal digits; null stays null.

    Each purpose has a key of its own, so a name that reads like an email does
    not get that email's pseudonym.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def email_pseudonym(secret: str) -> Column:
    return F.concat(keyed_hash(F.col("email"), secret, "email"), F.lit(DOMAIN))


def pseudonymised(rows: DataFrame, secret: str) -> DataFrame:
    """The rows with their emails and names replaced, where they have such columns."""
    new = {"email": email_pseudonym(secret), "nombre": keyed_hash(F.col("nombre"), secret, "name")}
    return rows.withColumns({name: value for name, value in new.items() if name in rows.columns})


def refresh_dev_stage(spark: SparkSession, lake: dict[str, DataFrame], root: str, secret: str, stage: str = "dev") -> DataFrame:
    """Publish the production tables as snapshots of ``stage`` with pseudonymous customers.

    Returns the rows of every customer and tenant in the new snapshots.  If
    anything fails, the old snapshots stay.  A lake that already holds
    pseudonyms made with this secret together with their emails is refused, as
    a pseudonym would then be a production email.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    emails = reduce(DataFrame.union, [rows.select("email") for rows in lake.values() if "email" in rows.columns])
    alike = emails.where(F.endswith("email", F.lit(DOMAIN))).distinct()
    if not emails.select(email_pseudonym(secret).alias("email")).join(alike, "email", "left_semi").isEmpty():
        raise ValueError("the lake holds pseudonyms made with this secret; use another one")
    publish_together(spark, {entity: pseudonymised(rows, secret) for entity, rows in lake.items()}, root, stage)
    return customer_rows(spark, root, stage)


def customer_rows(spark: SparkSession, root: str, stage: str = "dev") -> DataFrame:
    """Sign-ups, orders and reservations of each email and tenant in a stage's snapshots."""
    parts = []
    for entity, counted in COUNTED.items():
        rows = read_snapshot(spark, snapshot_path(root, stage, f"{entity}-{stage}"), lake_schema(entity))
        parts.append(rows.select("email", "tenant_id", *[F.lit(int(name == counted)).cast("long").alias(name) for name in COUNTED.values()]))
    return reduce(DataFrame.unionByName, parts).groupBy("email", "tenant_id").agg(*[F.sum(name).alias(name) for name in COUNTED.values()])


def run_refresh_dev_stage(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Refreshes the dev stage of a fresh lake; without a secret, with one that is drawn for this run and forgotten."""
    lake = {e: read_table(spark, folder, e) for e in ENTITIES}
    return refresh_dev_stage(spark, lake, f"{work_dir(spark, 'dev-stage')}/lake", secret or secrets.token_hex(32))
