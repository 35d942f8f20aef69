"""Tables and views that are reached by name."""

import os
import uuid
from datetime import date, datetime

import pytest

from tillroll.plans import gold, landing, views
from tillroll.plans.silver import Silver, silver_orders
from tillroll.sources import catalog

AT = datetime(2024, 1, 1)


@pytest.fixture
def layer():
    return f"t_{uuid.uuid4().hex[:10]}"


def _orders(spark, rows):
    """Made-up orders, landed in the order of the list."""
    full = [(i, "C1", day, status, "cash", amount, "x", "f", datetime(2024, 7, 1, 0, n), "b") for n, (i, day, status, amount) in enumerate(rows)]
    return spark.createDataFrame(
        full, "order_id string, customer_id string, order_date string, status string, payment_method string, total_amount double, "
              "shipping_city string, _source_file string, _ingested_at timestamp, _batch_id string")


def test_replaced_table_shows_only_its_last_content(spark, layer):
    name = f"{layer}.numbers"
    catalog.replace_table(spark.range(3), name)
    count = f"SELECT COUNT(*) AS n FROM {name}"
    assert spark.sql(count).first().n == 3
    catalog.replace_table(spark.range(5), name)
    assert spark.sql(count).first().n == 5
    catalog.replace_table(spark.range(2).selectExpr("CAST(id AS STRING) AS id", "1 AS more"), name)
    assert [tuple(r) for r in spark.table(name).orderBy("id").collect()] == [("0", 1), ("1", 1)]


def test_appended_loads_join_and_repeat_without_effect(spark, layer):
    name = f"{layer}.numbers"
    for load, rows in (("a", 3), ("b", 4), ("a", 100), ("none", 0)):
        catalog.append_load(spark.range(rows), name, load)
    assert {(r["_load"], r["count"]) for r in spark.table(name).groupBy("_load").count().collect()} == {("a", 3), ("b", 4)}


def test_readers_never_see_a_stopped_write(spark, layer):
    name = f"{layer}.numbers"
    catalog.append_load(spark.range(3), name, "a")
    # What a write leaves behind when it stops before it is complete.
    left = f"{catalog.table_dir(spark, name)}/version=b"
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert spark.table(name).count() == 3
    catalog.append_load(spark.range(2), name, "b")
    assert spark.table(name).count() == 5


def test_a_new_catalogue_finds_the_loads_again(spark, layer):
    added, parts = f"{layer}.added", f"{layer}.parts"
    for load in ("a", "b"):
        catalog.append_load(spark.range(2), added, load)
    catalog.replace_parts(spark.range(4).selectExpr("id", "CAST(id % 2 AS STRING) AS part"), parts, "part", "1")
    catalog.replace_parts(spark.range(9, 10).selectExpr("id", "'1' AS part"), parts, "part", "2")
    for name in (added, parts):
        spark.sql(f"DROP TABLE {name}")  # only the catalogue's entry: the files are external
    assert catalog.open_table(spark, added, spark.range(1).schema).count() == 4
    again = catalog.open_table(spark, parts, spark.range(1).schema, "part")
    assert sorted(map(tuple, again.collect())) == [(0, "0"), (2, "0"), (9, "1")]


def _files(spark, table):
    """The files of each part of a table."""
    found = {}
    for path in spark.table(table).inputFiles():
        found.setdefault(path.rsplit("/", 2)[1], set()).add(path)
    return found


def test_landed_files_keep_their_relative_path(spark, layer, scratch_dir):
    os.makedirs(f"{scratch_dir}/landing/products")
    for day in ("2024-01-01", "2024-01-02 a+b%"):
        with open(f"{scratch_dir}/landing/products/{day}.csv", "w") as f:
            f.write("product_id,product_name,category,brand,unit_price,is_available,sku\nP1,Cup,HOME,,1.5,true,\n")
    paths = {"products": f"{scratch_dir}/landing/products"}
    for _ in range(2):
        assert landing.land_csv_sources(spark, paths, "b1", AT, layer).collect() == [("products", 2)]
    landed = {r["_source_file"] for r in spark.table(f"{layer}.products").collect()}
    assert landed == {"landing/products/2024-01-01.csv", "landing/products/2024-01-02 a+b%.csv"}


def test_source_files_are_found_by_plain_text_below_any_folder(spark, scratch_dir):
    found = {}
    for folder in ("landing/a/landing/products", "two\nlines/landing/products", "elsewhere/100%"):
        os.makedirs(f"{scratch_dir}/{folder}")
        with open(f"{scratch_dir}/{folder}/day+1 x.csv", "w") as f:
            f.write("product_id\nP1\n")
        rows = spark.read.csv(f"{scratch_dir}/{folder}", header=True).select("product_id", landing.landed_path().alias("path"))
        # A pattern for each row took longer than reading the row.
        assert "regexp" not in rows._jdf.queryExecution().toString()
        found[folder] = rows.first().path
    assert found.pop("elsewhere/100%").endswith(f"{scratch_dir}/elsewhere/100%/day+1 x.csv")
    assert set(found.values()) == {"landing/products/day+1 x.csv"}


def test_views_give_the_rows_of_their_jobs_and_follow_their_tables(spark, data_dir):
    s = Silver(spark, f"{data_dir}/sf0.001")
    got = views.query_layers_by_sql_job(spark, f"{data_dir}/sf0.001", "SELECT COUNT(*) AS n FROM silver.orders WHERE status LIKE 'ship%'")
    assert got.first().n == s.orders().where("status LIKE 'ship%'").count() > 0
    jobs = {
        "v_order_summary": gold.order_summary(s.orders(), s.customers(), s.lines()),
        "v_product_stock": gold.product_stock(s.products(), s.inventory()),
        "v_top_endpoints": gold.endpoint_stats(s.web_logs()), "v_daily_orders": gold.daily_orders(s.orders()),
    }
    for name, job in jobs.items():
        view = spark.table(f"silver.{name}")
        assert view.dtypes == job.dtypes
        assert sorted(map(repr, view.collect())) == sorted(map(repr, job.collect())), name

    text = views.ALL_CANCELLED + " WHERE customer_id = 'C1'"
    order = silver_orders(_orders(spark, [("new", "2024-01-01", "cancelled", 7.005)]))
    assert spark.sql(text).count() == 0
    order.write.insertInto("silver.orders")
    assert [tuple(r) for r in spark.sql(text).collect()] == [("C1", None, 1, 7.01)]
    catalog.replace_table(order.limit(0), "silver.orders")
    assert spark.sql(views.ALL_CANCELLED).count() == 0
