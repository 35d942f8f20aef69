"""Jobs over empty inputs return empty results (or their one summary row)."""

import os

from pyspark.sql import functions as F

from tillroll.plans import gold, orders, quality, subtotals
from tillroll.plans.silver import Silver


def test_ordering_jobs_accept_empty_inputs(spark, data_dir):
    s = Silver(spark, os.path.join(data_dir, "sf0.001"))
    no_orders = s.orders().where(F.lit(False))
    no_lines = s.lines().where(F.lit(False))
    customers = s.customers()
    assert gold.rfm_scores(no_orders).count() == 0
    assert gold.top_customers(no_orders, customers).count() == 0
    assert orders.orders_global_rank(no_orders).count() == 0
    assert orders.first_spend_crossing(no_orders).count() == 0
    assert orders.steps_to_next_greater_order(no_orders).count() == 0
    assert orders.first_n_valid_orders(no_orders).count() == 0
    assert orders.complement_quantity_pairs(no_lines).count() == 0
    assert orders.nth_highest_order_amount(no_orders).first()["amount"] is None
    assert gold.item_deltas(no_lines).count() == 0
    total = subtotals.sales_rollup(no_lines, no_orders).collect()
    assert [(r["level"], r["revenue"], r["units"]) for r in total] == [("total", 0.0, 0)]
    kpis = gold.revenue_kpis(no_orders).first()
    assert kpis["total_orders"] == 0 and kpis["cancellation_rate_pct"] is None
    report = quality.quality_report({
        "customers": customers.where(F.lit(False)), "orders": no_orders, "order_items": no_lines,
        "products": s.products().where(F.lit(False)), "inventory": s.inventory().where(F.lit(False)),
    }).collect()
    assert len(report) == 22 and all(r["status"] == "PASS" for r in report)
