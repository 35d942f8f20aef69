"""Access to the landed tables of a data set folder.

A data set folder holds one Parquet table per source (``bronze_orders``,
``api_responses``, ``staff`` ...). Jobs take the folder as an argument and
read only the columns and rows they need; Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one landed table of a data set folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """The landed tables of one data set folder, named as the landing jobs write them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("bronze_customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("bronze_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("bronze_order_items")

    @property
    def products(self) -> DataFrame:
        return self.table("bronze_products")

    @property
    def inventory(self) -> DataFrame:
        return self.table("bronze_inventory")

    @property
    def stores(self) -> DataFrame:
        return self.table("bronze_stores")

    @property
    def web_logs(self) -> DataFrame:
        return self.table("bronze_web_logs")

    @property
    def app_logs(self) -> DataFrame:
        return self.table("bronze_app_logs")

    @property
    def weather_responses(self) -> DataFrame:
        return self.table("weather_responses")

    @property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def staff(self) -> DataFrame:
        return self.table("staff")
