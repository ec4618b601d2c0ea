"""The transfer plan keeps its promises; all stock is made up."""

import random
from collections import Counter

from dockflow.operators.transfers import transfer_plan


def test_plan_covers_all_need_that_spare_stock_can(spark):
    rng = random.Random(6)
    rows = [
        (f"S{rng.randrange(40)}", f"W{rng.randrange(8)}", rng.randrange(60), rng.randrange(20), rng.randrange(50))
        for _ in range(400)
    ]
    odd = [(None, "W1", 90, 0, 0), ("S1", None, 90, 0, 0), ("S1", "W1", 90, 0, None)]
    stock = spark.createDataFrame(
        rows + odd, "sku_id string, warehouse_id string, on_hand_qty long, reserved_qty long, reorder_level long"
    )
    plan = transfer_plan(stock).collect()
    spare = Counter()
    for sku, warehouse, on_hand, reserved, level in rows:
        spare[sku, warehouse] += on_hand - reserved - level
    given, got, moved = Counter(), Counter(), Counter()
    for r in plan:
        assert r.units > 0
        given[r.sku_id, r.from_warehouse] += r.units
        got[r.sku_id, r.to_warehouse] += r.units
        moved[r.sku_id] += r.units
    assert len(plan) == len({(r.sku_id, r.from_warehouse, r.to_warehouse) for r in plan}) > 40
    assert all(n <= spare[k] for k, n in given.items()) and all(n <= -spare[k] for k, n in got.items())
    for sku in {s for s, _ in spare}:
        own = [n for (s, _), n in spare.items() if s == sku]
        assert moved[sku] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))
