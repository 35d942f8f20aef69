"""tillroll: a Spark-native retail data platform.

Raw landings (CSV, JSON, XML, logs, API payloads) become bronze tables,
bronze is conformed into typed, deduplicated silver tables, and silver feeds
gold marts, data-quality reports and incremental loads. Every job is a
function from DataFrames to DataFrames, so Catalyst plans each one whole.
"""

__version__ = "0.1.0"
