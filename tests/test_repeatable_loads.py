"""Loads that are run again, also after a stop in the middle of a write."""

from datetime import datetime

from tillroll.plans import landing, quality
from tillroll.sources.store import read_latest, versions, write_version


def test_landing_a_csv_batch_twice_gives_the_same_counts(spark, scratch_dir, data_dir):
    columns = landing.CSV_SCHEMAS["products"].fieldNames()
    rows = spark.read.parquet(f"{data_dir}/sf0.001/bronze_products.parquet").select(*columns)
    rows.write.option("header", True).csv(f"{scratch_dir}/in")
    runs = [
        landing.land_csv_sources(spark, {"products": f"{scratch_dir}/in"}, "b1", datetime(2025, 1, 1), "landed_twice").collect()
        for _ in range(2)
    ]
    assert runs[0] == runs[1] and runs[0][0].rows_landed == rows.count()


def test_a_stopped_write_does_not_block_the_next_attempt(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=7")
    assert versions(spark, table) == [] and read_latest(spark, table) is None
    path = write_version(spark.range(5), table, "7")
    assert write_version(spark.range(9), table, "7") == path
    assert versions(spark, table) == ["7"] and read_latest(spark, table).count() == 5


def test_audit_reports_a_missing_table(spark, scratch_dir, data_dir):
    for name in ("customers", "orders", "order_items", "products", "inventory"):
        spark.read.parquet(f"{data_dir}/sf0.001/bronze_{name}.parquet").write.parquet(f"{scratch_dir}/bronze_{name}.parquet")
    rows = quality.row_count_audit_job(spark, scratch_dir).filter("table_name = 'stores'").collect()
    assert [(r.row_count, r.status) for r in rows] == [(None, "missing")] * 2
