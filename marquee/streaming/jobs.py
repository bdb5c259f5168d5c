"""Incremental versions of the lake jobs, on Structured Streaming.

Every job keeps its progress in a checkpoint folder, so a stopped and
restarted query neither loses nor repeats input.  Outputs are exactly
once:

* row-wise jobs (order details, reservation enrichment) append to a file
  sink, whose commit log records which files belong to finished batches;
* aggregates keep their state in the checkpoint and merge each batch's
  changed groups into a result table by key, or fold each batch's change
  into a small totals table versioned by batch id;
* jobs that write several tables make each micro-batch one commit, named by
  stream and batch, and a batch that is replayed after a restart finds it.

No result depends on the order of arrival: late rows count like any other.
The daily sales keep a watermark on the order time, which only tells which
days are settled.
"""

from __future__ import annotations

import math
import sys
import uuid
from decimal import Decimal

import pandas as pd
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee.functions.money import money_sums, money_total, total_of, weighted
from marquee.functions.time_text import parse_time_text
from marquee.operators.tagged import plain_json
from marquee.operators.validate import Checked, check, quarantine_rows
from marquee.plans.reports import order_details, reservations_with_movies
from marquee.schemas import ENTITIES, ORDENES
from marquee.sources import files
from marquee.sources.lake import snapshot_path
from marquee.sources.tagged import scan_items
from marquee.sources.warehouse import Warehouse


# Versions are grouped by batch id into folders of this many, so finding the
# latest lists one group (and the group names), not every batch ever run.
VERSIONS_PER_GROUP = 1000


def _version_path(versions: str, batch_id: int) -> str:
    return f"{versions}/{batch_id // VERSIONS_PER_GROUP:09d}/{batch_id:012d}"


def _latest_version(spark: SparkSession, versions: str, before: int) -> str | None:
    """The newest version written for a batch id below ``before``, if any."""
    groups = sorted((n for n in files.list_names(spark, versions) if n.isdigit()), reverse=True)
    for group in groups:
        if int(group) * VERSIONS_PER_GROUP >= before:
            continue
        names = [n for n in files.list_names(spark, f"{versions}/{group}") if n.isdigit() and int(n) < before]
        if names:
            return f"{versions}/{group}/{max(names)}"
    return None


def _publish_version(spark: SparkSession, df: DataFrame, versions: str, batch_id: int) -> None:
    """Write ``df`` as the version of a batch: staged, then one rename."""
    staged = f"{versions}/_staged-{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    files.rename(spark, staged, _version_path(versions, batch_id))


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """Name of the micro-batch being handled: its stream's id, which restarts keep, and its number."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"


# Streaming ingest -------------------------------------------------------------


def stream_ingest(items: DataFrame, root: str, stage: str, checkpoint: str, entities=ENTITIES) -> StreamingQuery:
    """Append each arriving item, decoded, as a line of its table's snapshot folder.

    Each micro-batch writes one subfolder per table, staged under a hidden
    name and renamed into place; a replayed batch finds its subfolders and
    skips them.  An item that cannot be decoded is kept as it arrived, in
    the table's folder under ``_rejected``, from the same pass.
    """
    spark = items.sparkSession
    value = plain_json("item")
    decoded = scan_items(items, stage, entities).select(
        F.when(value.isNull(), F.lit("rejected")).otherwise(F.lit("lines")).alias("kind"),
        F.regexp_replace("table_name", "-", "_").alias("folder"),
        F.coalesce(value, F.col("item")).alias("value"),
    )
    places = {"lines": f"{root}-{stage}", "rejected": f"{root}-{stage}/_rejected"}

    def commit(batch: DataFrame, batch_id: int) -> None:
        staged = f"{root}-{stage}/_staging/stream-{batch_id}-{uuid.uuid4().hex}"
        batch.write.partitionBy("kind", "folder").text(staged)
        for kind, place in places.items():
            for name in files.list_names(spark, f"{staged}/kind={kind}"):
                if not name.startswith("folder="):
                    continue
                target = f"{place}/{name.split('=', 1)[1]}/batch-{_batch_name(spark, batch_id)}"
                if not files.exists(spark, target):
                    files.rename(spark, f"{staged}/kind={kind}/{name}", target)
        files.remove_own_staging(spark, staged)

    return decoded.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def streamed_lines(spark: SparkSession, root: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """The lines the streaming ingest has committed, per source table."""
    parts = []
    for e in entities:
        source = f"{e}-{stage}"
        path = snapshot_path(root, stage, source)
        if files.exists(spark, path):
            lines = spark.read.option("recursiveFileLookup", "true").text(path)
            parts.append(lines.select(F.lit(source).alias("table_name"), F.col("value")))
    out = spark.createDataFrame([], "table_name string, value string")
    for p in parts:
        out = out.unionByName(p)
    return out


# Row-wise jobs ------------------------------------------------------------------


def stream_rows(rows: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's rows to a Parquet file sink, exactly once."""
    return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start(out)


# Aggregates -------------------------------------------------------------------


def stream_product_sales(orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep units and exact revenue per (product id, order tenant) up to date.

    The running aggregate lives in the checkpointed state; each batch's
    changed groups replace their rows of the previous result (null keys
    included, matched null-safely), and the result is written as a new
    version named by the batch id, published by one rename.  A replayed
    batch finds its version and is skipped; readers take the latest
    version (:func:`product_sales_result`).
    """
    spark = orders.sparkSession
    keys = ["product_id", "tenant_id"]
    elements = orders.select("tenant_id", F.explode("products").alias("p")).select(
        F.col("p.product_id").alias("product_id"), "tenant_id", F.col("p.price").alias("price")
    )
    changed = elements.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cantidad_vendida"), money_total("price").alias("ingresos_totales")
    )

    versions = f"{out}/versions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if files.exists(spark, _version_path(versions, batch_id)):
            return
        previous = _latest_version(spark, versions, batch_id)
        current = spark.read.parquet(previous) if previous else None
        _publish_version(spark, _merge_by_key(current, batch, keys), versions, batch_id)

    return changed.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start()


def _merge_by_key(current: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The current rows with the batch's rows replacing the rows of the same keys."""
    if current is None:
        return batch
    match = [current[k].eqNullSafe(batch[k]) for k in keys]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    return current.join(batch, cond, "left_anti").unionByName(batch)


def product_sales_result(spark: SparkSession, out: str) -> DataFrame:
    """The current result of :func:`stream_product_sales`."""
    latest = _latest_version(spark, f"{out}/versions", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "product_id string, tenant_id string, cantidad_vendida bigint, ingresos_totales double")
    return spark.read.parquet(latest)


#: Parts into which the users of a tenant are dealt; each is one entry of the state store, an Arrow batch with a row per user.
USER_PARTS = 512
USER_STATE = "users binary"
USER_COUNTS = ["r_row", "r_id", "o_row", "o_priced", "o_nan", "o_high", "o_low"]
# Amounts are kept in whole units of 1e-18 as integers of any size, written as text.
STORED_USERS = pa.schema([("email", pa.string()), *[(c, pa.int64()) for c in USER_COUNTS], ("o_sum", pa.string())])
TENANT_DELTA = "tenant_id string, d_users long, d_reservations long, d_priced long, d_whole string, d_units string, d_odd array<long>"
UNIT_DIGITS = 18


def _units(value: float) -> int:
    """A stored double as the decimal it prints as, in units."""
    sign, digits, exponent = Decimal(repr(float(value))).as_tuple()
    shift = exponent + UNIT_DIGITS
    whole = int("".join(map(str, digits)))
    whole = whole * 10**shift if shift >= 0 else whole // 10**-shift
    return -whole if sign else whole


USER_SUMS = (
    "email string, tenant_id string, r_row long, r_id long, o_row long, o_priced long, o_nan long, o_high long, o_low long, o_sum string"
)


def _user_sums(frames):
    """Combine the events of each user and tenant within every Arrow batch.

    A user with very many events reaches its state as a few rows.  NaN totals
    arrive flagged in o_nan with a null price; pandas shows nulls as NaN.
    """
    for pdf in frames:
        prices = pdf["total_price"]
        sums = pdf.drop(columns="total_price").assign(
            o_priced=prices.notna().astype("int64") + pdf["o_nan"],
            o_high=(prices == math.inf).astype("int64"),
            o_low=(prices == -math.inf).astype("int64"),
            o_sum=pd.Series([_units(p) if math.isfinite(p) else 0 for p in prices], index=pdf.index, dtype=object),
        )
        sums = sums.groupby(["email", "tenant_id"], sort=False, as_index=False).sum()
        yield sums.assign(o_sum=[str(s) for s in sums["o_sum"]])


def _added_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each user with the sums of its rows."""
    codes, emails = pd.factorize(rows["email"])
    amounts = [0] * len(emails)
    for user, amount in zip(codes, rows["o_sum"]):
        amounts[user] += int(amount)
    return rows[USER_COUNTS].groupby(codes).sum().assign(email=emails, o_sum=[str(a) for a in amounts])


def _totals(users: pd.DataFrame) -> list[int]:
    """What users add to their tenant's totals: users, reservations, priced, NaN, +inf and -inf pairs, and revenue in units."""
    r_rows = users["r_row"]
    paired = (r_rows > 0) & (users["o_row"] > 0)
    pairs = [users["r_id"] * users["o_row"], *[r_rows * users[c] for c in ("o_priced", "o_nan", "o_high", "o_low")]]
    return [int(n.sum()) for n in (paired, *pairs)] + [sum(r * int(amount) for r, amount in zip(r_rows.tolist(), users["o_sum"]))]


def _tenant_deltas(key, batches, state):
    """Add new sums to those of a part of a tenant's users; emit the change of the tenant's totals.

    A user counts for its tenant once it has both a reservation and an
    order.  Its pairs are ``r_id * o_row`` reservations and ``r_row * o_sum``
    revenue, so the change of the tenant's totals is the new products minus
    the old ones; nothing else is kept.  Totals that are NaN or infinite
    cannot be summed exactly; they are counted apart (``d_odd``: NaN, +inf,
    -inf), weighted by reservation rows the same way.
    """
    rows, before = list(batches), [0] * 7
    if state.exists:
        stored = pa.ipc.read_record_batch(pa.py_buffer(bytes(state.get[0])), STORED_USERS).to_pandas()
        rows, before = [stored, *rows], _totals(stored)
    users = _added_up(pd.concat(rows, ignore_index=True))
    state.update((pa.RecordBatch.from_pandas(users, STORED_USERS, preserve_index=False).serialize().to_pybytes(),))
    paired, reservations, priced, *odd, revenue = (n - b for n, b in zip(_totals(users), before))
    whole, units = divmod(revenue, 10**UNIT_DIGITS)
    yield pd.DataFrame(
        {
            "tenant_id": [key[0]],
            "d_users": [paired],
            "d_reservations": [reservations],
            "d_priced": [priced],
            "d_whole": [str(whole)],
            "d_units": [str(units)],
            "d_odd": [odd],
        }
    )


# The state function runs on executors; ship it with the task so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])




def stream_tenant_revenue(reservations: DataFrame, orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep reservation counts and order revenue per tenant up to date.

    Both tables arrive as one stream of events keyed by (email, tenant).
    Per-user counters live only in the checkpointed state store; each
    micro-batch emits the change its users make to their tenant's totals,
    and the totals (one row per tenant) are written as a new version named
    by the batch id.  A replayed batch finds its version and is skipped.
    The users of a tenant are dealt by email into a fixed number of parts,
    which are worked on as a whole: a call for every single user would take
    far longer than its sums.  A micro-batch reads and writes the parts that
    its users are in, and reservation-order pairs are never formed.
    """
    spark = reservations.sparkSession
    keys = ["email", "tenant_id"]
    events = reservations.select(
        *keys,
        F.lit(1).alias("r_row"),
        F.when(F.col("reservation_id").isNotNull(), 1).otherwise(0).alias("r_id"),
        F.lit(0).alias("o_row"),
        F.lit(None).cast("double").alias("total_price"),
        F.lit(0).alias("o_nan"),
    ).unionByName(
        orders.select(
            *keys,
            F.lit(0).alias("r_row"),
            F.lit(0).alias("r_id"),
            F.lit(1).alias("o_row"),
            F.when(~F.isnan("total_price"), F.col("total_price")).alias("total_price"),
            F.isnan("total_price").cast("int").alias("o_nan"),
        )
    )
    deltas = (
        events.where(F.col("email").isNotNull() & F.col("tenant_id").isNotNull())
        .mapInPandas(_user_sums, USER_SUMS)
        .withColumn("part", F.crc32("email") % USER_PARTS)
        .groupBy("tenant_id", "part")
        .applyInPandasWithState(_tenant_deltas, TENANT_DELTA, USER_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    versions = f"{out}/versions"

    def fold(batch: DataFrame, batch_id: int) -> None:
        target = _version_path(versions, batch_id)
        if files.exists(spark, target):
            return
        change = batch.select(
            "tenant_id",
            F.col("d_users").alias("users"),
            F.col("d_reservations").alias("reservations"),
            F.col("d_priced").alias("priced"),
            F.col("d_whole").cast("decimal(38,0)").alias("whole"),
            F.col("d_units").cast("decimal(38,0)").alias("units"),
            F.col("d_odd")[0].alias("nan_pairs"),
            F.col("d_odd")[1].alias("pos_inf_pairs"),
            F.col("d_odd")[2].alias("neg_inf_pairs"),
        )
        previous = _latest_version(spark, versions, batch_id)
        if previous:
            change = spark.read.parquet(previous).unionByName(change)
        totals = change.groupBy("tenant_id").agg(
            F.sum("users").alias("users"),
            F.sum("reservations").alias("reservations"),
            F.sum("priced").alias("priced"),
            F.sum("whole").alias("whole"),
            F.sum("units").alias("units"),
            F.sum("nan_pairs").alias("nan_pairs"),
            F.sum("pos_inf_pairs").alias("pos_inf_pairs"),
            F.sum("neg_inf_pairs").alias("neg_inf_pairs"),
        )
        _publish_version(spark, totals, versions, batch_id)

    return deltas.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def tenant_revenue_result(spark: SparkSession, out: str) -> DataFrame:
    """The current per-tenant result of :func:`stream_tenant_revenue`."""
    latest = _latest_version(spark, f"{out}/versions", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "reservation_tenant string, total_reservations bigint, total_revenue double")
    finite = {"whole": "whole", "units": "units", "cents": "0", "floating": "0D", "priced": "1", "beyond": "0"}
    return (
        spark.read.parquet(latest)
        .where(F.col("users") > 0)
        .select(
            F.col("tenant_id").alias("reservation_tenant"),
            F.col("reservations").alias("total_reservations"),
            F.when(F.col("priced") == 0, F.lit(None).cast("double"))
            .when((F.col("nan_pairs") > 0) | ((F.col("pos_inf_pairs") > 0) & (F.col("neg_inf_pairs") > 0)), F.lit(math.nan))
            .when(F.col("pos_inf_pairs") > 0, F.lit(math.inf))
            .when(F.col("neg_inf_pairs") > 0, F.lit(-math.inf))
            .otherwise(F.expr(total_of(finite)))
            .alias("total_revenue"),
        )
    )


# Daily sales ------------------------------------------------------------------

#: Batches after which the changes of daily sales, or of orders, are put together in one table.
BATCHES_PER_BASE = 50


def _versions_between(spark: SparkSession, versions: str, first: int, before: int) -> list[str]:
    """Versions written for the batch ids from ``first`` up to ``before``."""
    found = []
    for group in files.list_names(spark, versions):
        if group.isdigit() and first // VERSIONS_PER_GROUP <= int(group) and int(group) * VERSIONS_PER_GROUP < before:
            names = [n for n in files.list_names(spark, f"{versions}/{group}") if n.isdigit() and first <= int(n) < before]
            found += [f"{versions}/{group}/{n}" for n in names]
    return found


def changes_below(spark: SparkSession, out: str, before: int) -> list[str]:
    """Tables that hold all batches below ``before``: the latest base and the changes since."""
    base = _latest_version(spark, f"{out}/bases", before)
    first = int(base.rsplit("/", 1)[1]) + 1 if base else 0
    return ([base] if base else []) + _versions_between(spark, f"{out}/changes", first, before)


def _daily_sums(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """Sums per tenant and day of all batches below ``before``: the latest base and the changes since."""
    paths = changes_below(spark, out, before)
    if not paths:
        return None
    sums = {name: F.expr(s) for name, s in weighted(money_sums("total_price"), "1").items()}
    counts = {name: F.sum(name) for name in ("orders", "units_sold")}
    changes = spark.read.parquet(*paths)
    # The types stay those of the first sums, however often they are added up.
    totals = [c.cast(changes.schema[n].dataType).alias(n) for n, c in (counts | sums).items()]
    return changes.groupBy("tenant_id", "order_day").agg(*totals, F.max("latest").alias("latest"))


def stream_daily_sales(orders: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep orders, units and exact revenue per tenant and order day up to date.

    Every micro-batch adds one small table with the sums of its own orders, so
    its work grows with the batch, whatever is stored already; now and then
    those tables are added up into a base.  A table is named by its batch and
    appears by one rename, and a batch that is replayed after a restart finds
    it.  Orders of settled days correct their day like any other.
    """
    spark = orders.sparkSession
    timed = orders.select("tenant_id", parse_time_text("created_at").alias("ordered"), "total_price", F.coalesce(F.size("products"), F.lit(0)).alias("sold"))

    def add(batch: DataFrame, batch_id: int) -> None:
        if files.exists(spark, _version_path(f"{out}/changes", batch_id)):
            return
        if batch_id and batch_id % BATCHES_PER_BASE == 0 and not files.exists(spark, _version_path(f"{out}/bases", batch_id - 1)):
            _publish_version(spark, _daily_sums(spark, out, batch_id), f"{out}/bases", batch_id - 1)
        sums = [F.expr(s).alias(name) for name, s in money_sums("total_price").items()]
        # A size of -1 stands for a missing array.
        changed = batch.groupBy("tenant_id", F.to_date("ordered").alias("order_day")).agg(
            F.count("*").alias("orders"), F.sum(F.greatest("sold", F.lit(0))).alias("units_sold"), *sums, F.max("ordered").alias("latest")
        )
        _publish_version(spark, changed, f"{out}/changes", batch_id)

    return timed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_sales_result(spark: SparkSession, out: str, lateness: str = "INTERVAL 2 DAYS") -> DataFrame:
    """The current result of :func:`stream_daily_sales`, with ``settled``.

    The watermark is the latest order time seen, less the expected lateness; days before
    the one it lies in are settled.  Orders without a readable time are under
    a null day, which never is.
    """
    sums = _daily_sums(spark, out, 1 << 62)
    if sums is None:
        return spark.createDataFrame([], "tenant_id string, order_day date, orders long, units long, total_revenue double, settled boolean")
    watermark = sums.agg(F.max("latest") - F.expr(lateness)).first()[0]
    total = F.expr(total_of({name: name for name in money_sums("total_price")}))
    settled = F.coalesce(F.col("order_day") < F.lit(watermark and watermark.date()), F.lit(False))
    return sums.select(
        "tenant_id", "order_day", "orders", F.col("units_sold").alias("units"), total.alias("total_revenue"), settled.alias("settled")
    )


# Validation -------------------------------------------------------------------


def stream_validate_orders(orders: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Judge each arriving order alone; load headers and bridge rows, quarantine the rest.

    A micro-batch's three outputs are one commit, named by the stream and the
    batch, so a replayed batch adds nothing.
    """
    spark = orders.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        checked = Checked(check(batch, ORDENES, keep_raw=True), ORDENES)
        tables = {
            ORDENES.table: checked.valid(),
            ORDENES.child_table: checked.valid_children(),
            "Quarantine": quarantine_rows(checked, "ordenes"),
        }
        wh.commit(tables, _batch_name(spark, batch_id))

    return orders.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


# Jobs over a folder of lake tables: each streams the whole table once into
# fresh folders below the session's checkpoint folder and returns the result.


def _base(spark) -> str:
    from marquee.session import work_dir

    return work_dir(spark, "stream")


def run_stream_ingest_snapshot(spark, folder: str, stage: str = "prod") -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    stream_ingest(stream_table(spark, folder, "tagged_items"), f"{base}/lake", stage, f"{base}/checkpoint").awaitTermination()
    return streamed_lines(spark, f"{base}/lake", stage)


def run_stream_order_details(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    stream_rows(order_details(stream_table(spark, folder, "ordenes")), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def run_stream_reservations_with_movies(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import read_table, stream_table

    base = _base(spark)
    rows = reservations_with_movies(
        stream_table(spark, folder, "reservas"), read_table(spark, folder, "horarios"), read_table(spark, folder, "peliculas")
    )
    stream_rows(rows, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")


def run_stream_product_sales(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    stream_product_sales(stream_table(spark, folder, "ordenes"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return product_sales_result(spark, f"{base}/out")


def run_stream_tenant_reservation_revenue(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    stream_tenant_revenue(
        stream_table(spark, folder, "reservas"), stream_table(spark, folder, "ordenes"), f"{base}/out", f"{base}/checkpoint"
    ).awaitTermination()
    return tenant_revenue_result(spark, f"{base}/out")


def run_stream_daily_tenant_sales(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    stream_daily_sales(stream_table(spark, folder, "ordenes"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return daily_sales_result(spark, f"{base}/out").drop("settled")


def run_stream_validate_orders(spark, folder: str) -> DataFrame:
    from marquee.sources.tables import stream_table

    base = _base(spark)
    wh = Warehouse(spark, f"{base}/warehouse")
    stream_validate_orders(stream_table(spark, folder, "ordenes"), wh, f"{base}/checkpoint").awaitTermination()
    return wh.read(ORDENES.table)
