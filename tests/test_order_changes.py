"""Order changes in any order of arrival, with repeats and a restart between batches. All rows are made up."""

from __future__ import annotations

import random

from marquee.streaming import jobs
from marquee.streaming import order_changes as O


def test_newest_version_counts_whenever_it_arrives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_BASE", 3)
    draws, feed = random.Random(2), []
    for _ in range(400):
        op = draws.choice(["put", "put", "delete"])
        total = draws.choice([None, 1.0, 2.5, 9.0]) if op == "put" else None
        feed.append((f"o{draws.randrange(60)}", "e", "t", None, total, [("p", "n", total)] if total else None, draws.randrange(5), op))
    want = {}
    for order_id, _, _, _, total, _, version, op in feed:
        rank = (version, op == "put", total is not None, total or 0)
        want[order_id] = max(want.get(order_id, rank), rank)
    want = {k: (v[0], v[3] if v[2] else None) for k, v in want.items() if v[1]}

    def arrive(rows):
        spark.createDataFrame(rows, O.CHANGE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        changes = spark.readStream.schema(O.CHANGE).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed")
        O.stream_order_changes(changes, f"{tmp_path}/orders", f"{tmp_path}/checkpoint").awaitTermination()

    for k in range(0, 400, 80):
        arrive(feed[k : k + 80] + feed[:5])
    rows = O.current_orders(spark, f"{tmp_path}/orders").collect()
    assert {r.order_id: (r.version, r.total_price) for r in rows} == want and len(rows) == len(want)
    assert all((r.products[0].price if r.products else None) == r.total_price for r in rows)
