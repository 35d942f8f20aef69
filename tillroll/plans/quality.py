"""Data-quality checks and row routing.

Checks never stop a run: each one becomes a result row with PASS or FAIL.
All checks on one table are evaluated in a single aggregate pass, and the
reference checks are anti joins, so the whole suite is one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import ascii_digits, iso_date, money, pct, strip_ws
from tillroll.plans.silver import PAYMENT_METHODS, Silver
from tillroll.sources.store import path_exists
from tillroll.sources.tables import Sources

# The retail suite: required columns, unique keys, foreign keys and ranges.
NOT_NULL = {
    "customers": ("customer_id", "email", "full_name"),
    "orders": ("order_id", "customer_id", "order_date", "total_amount"),
    "order_items": ("item_id", "order_id", "product_id", "line_total"),
}
UNIQUE = (("customers", "customer_id"), ("orders", "order_id"), ("products", "product_id"), ("order_items", "item_id"))
REFERENCES = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)
RANGES = (
    ("orders", "total_amount", ">", 0),
    ("order_items", "quantity", ">", 0),
    ("order_items", "line_total", ">=", 0),
    ("inventory", "stock_qty", ">=", 0),
)

ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled", "returned")


def _result(name: str, kind: str, violations: Column, noun: str) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(kind).alias("check_type"),
        violations.cast("long").alias("violations"),
        F.when(violations == 0, "PASS").otherwise("FAIL").alias("status"),
        F.when(violations.isNull(), F.lit("missing column")).otherwise(F.format_string(f"%d {noun}", violations)).alias("detail"),
    )


def _missing(name: str, kind: str) -> Column:
    return _result(name, kind, F.lit(None).cast("long"), "")


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the retail checks over silver tables keyed by name (``customers``,
    ``orders``, ``order_items``, ``products``, ``inventory``).

    Each table is read once: its null, unique and range checks, and its
    foreign-key checks (a left join to the parent's distinct keys, which
    Catalyst prunes to the key column), all land in one aggregate.
    """
    per_table: dict[str, list[Column]] = {}
    inputs: dict[str, DataFrame] = dict(tables)

    def add(t: str, check: Column) -> None:
        per_table.setdefault(t, []).append(check)

    for t, cols in NOT_NULL.items():
        for c in cols:
            name = f"{t}.{c} not null"
            add(t, _result(name, "not_null", F.count_if(F.col(c).isNull()), "nulls") if c in tables[t].columns else _missing(name, "not_null"))
    for i, (t, c) in enumerate(UNIQUE):
        name = f"{t}.{c} unique"
        if c in tables[t].columns:
            # Rows minus distinct keys (NULL is one key) = rows that are not
            # the first of their key. A deduplicated table is already
            # clustered and sorted by its key, so this window adds no
            # exchange and no sort; it runs before the key joins below.
            first = Window.partitionBy(c).orderBy(c)
            inputs[t] = inputs[t].withColumn(f"_u{i}", F.row_number().over(first))
            add(t, _result(name, "unique", F.count_if(F.col(f"_u{i}") > 1), "duplicates"))
        else:
            add(t, _missing(name, "unique"))
    for i, (child, fk, parent, pk) in enumerate(REFERENCES):
        name = f"{child}.{fk} references {parent}"
        if fk in tables[child].columns and pk in tables[parent].columns:
            keys = tables[parent].select(F.col(pk).alias(f"_pk{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
            inputs[child] = inputs[child].join(keys, inputs[child][fk] == keys[f"_pk{i}"], "left")
            add(child, _result(name, "references", F.count_if(F.col(f"_hit{i}").isNull()), "orphans"))
        else:
            add(child, _missing(name, "references"))
    for t, c, op, bound in RANGES:
        name = f"{t}.{c} {op} {bound}"
        if c in tables[t].columns:
            ok = F.col(c) > bound if op == ">" else F.col(c) >= bound
            add(t, _result(name, "range", F.count_if(~ok), "rows out of range"))
        else:
            add(t, _missing(name, "range"))

    parts = [inputs[t].agg(F.array(*checks).alias("_r")).select(F.inline("_r")) for t, checks in per_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_reasons(orders: DataFrame) -> DataFrame:
    """Orders with the rules they break, in rule order."""
    rules = [
        ("missing customer_id", F.col("customer_id").isNull()),
        ("missing order_date", F.col("order_date").isNull()),
        ("missing total_amount", F.col("total_amount").isNull()),
        ("non-positive total_amount", F.col("total_amount") <= 0),
        ("unknown status", ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))),
        ("unknown payment_method", ~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in rules]))
    return orders.withColumn("reasons", reasons).withColumn("is_rejected", F.size("reasons") > 0)


def quarantine_orders(orders: DataFrame) -> DataFrame:
    """Every order with the rules it breaks."""
    return with_reasons(orders).select("order_id", "is_rejected", "reasons")


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean orders and rejected orders with their reasons, for two tables."""
    clean = checked.where(~F.col("is_rejected")).drop("is_rejected", "reasons")
    return clean, checked.where(F.col("is_rejected"))


def email_check(email: Column) -> Column:
    """``valid``, ``missing @`` or ``invalid``."""
    has_at = F.coalesce(F.instr(email, "@") > 0, F.lit(False))
    after = F.substring(email, F.instr(email, "@") + 1, F.length(email))
    return F.when(~has_at, "missing @").when(after.contains("."), "valid").otherwise("invalid")


def contact_quality(customers: DataFrame) -> DataFrame:
    """Each customer's phone digits and phone, e-mail and overall contact status."""
    digits = ascii_digits(F.col("phone"))
    n = F.length(digits)
    phone_status = F.when(n == 10, "valid").otherwise(F.format_string("invalid (%d digits)", n))
    email_status = email_check(F.col("email"))
    return customers.select(
        "customer_id",
        digits.alias("phone_digits"),
        phone_status.alias("phone_status"),
        email_status.alias("email_status"),
        F.when((phone_status == "valid") & (email_status == "valid"), "clean").otherwise("needs fix").alias("contact_status"),
    )


def incomplete_profiles(customers: DataFrame) -> DataFrame:
    """Active customers whose profile has an issue, labelled with the first one found."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    email = F.col("email")
    bad_email = email.isNull() | ~F.coalesce(email.rlike(r"@.*\."), F.lit(False))
    issue = F.when(blank("phone"), "missing phone").when(bad_email, "invalid email").when(blank("city"), "unknown city")
    return customers.where(F.col("is_active")).select("customer_id", "full_name", issue.alias("issue")).where(F.col("issue").isNotNull())


def batch_gate(bronze_orders: DataFrame, max_pct: float = 40.0) -> DataFrame:
    """Corruption per landed batch in arrival order; the first batch above
    ``max_pct`` fails and every later batch is skipped.

    Batches are aggregated first; the ordering window then runs over one row
    per batch.
    """
    corrupt = iso_date("order_date").isNull() | F.col("total_amount").isNull() | (F.col("total_amount") <= 0)
    per = bronze_orders.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.min("_ingested_at").alias("_first"),
        F.count("*").alias("total_rows"),
        F.count_if(corrupt).alias("corrupt_rows"),
        F.sum(F.when(~corrupt, F.col("total_amount").cast("decimal(28,10)"))).alias("_valid"),
    )
    w = Window.orderBy("_first", "batch_id")
    seq = per.select(
        "*",
        F.row_number().over(w).cast("int").alias("batch_seq"),
        pct("corrupt_rows", "total_rows").alias("_pct"),
    )
    failed = F.when(F.col("_pct") > max_pct, F.col("batch_seq"))
    gated = seq.withColumn("_first_fail", F.min(failed).over(Window.partitionBy(F.lit(1))))
    skipped = F.col("_first_fail").isNotNull() & (F.col("batch_seq") > F.col("_first_fail"))
    def keep(c: Column) -> Column:
        return F.when(~skipped, c)

    return gated.select(
        "batch_id",
        "batch_seq",
        keep(F.col("total_rows")).alias("total_rows"),
        keep(F.col("corrupt_rows")).alias("corrupt_rows"),
        keep(F.col("_pct")).alias("corrupt_pct"),
        keep(money(F.coalesce("_valid", F.lit(0)))).alias("valid_amount"),
        F.when(skipped, "skipped").when(F.col("_pct") > max_pct, "fail").otherwise("pass").alias("status"),
    )


def row_count_audit(layers: Mapping[str, Mapping[str, DataFrame | None]], expected: Sequence[str]) -> DataFrame:
    """Rows per (layer, table) with ``ok`` or ``missing``, and a grand total.

    ``layers`` maps a layer name to its tables; a table that is absent or
    None is reported missing. All counts run as one union job.
    """
    spark = next(df for tabs in layers.values() for df in tabs.values() if df is not None).sparkSession
    parts = []
    for layer, tabs in layers.items():
        for t in expected:
            df = tabs.get(t)
            if df is None:
                parts.append(spark.range(1).select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.lit(None).cast("long").alias("row_count"), F.lit("missing").alias("status")))
            else:
                parts.append(df.agg(F.count("*").alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count", F.lit("ok").alias("status")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    total = rows.agg(F.sum("row_count").alias("row_count")).select(
        F.lit("total").alias("layer"), F.lit(None).cast("string").alias("table_name"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), F.lit("ok").alias("status")
    )
    return rows.unionByName(total)


def partition_profile(df: DataFrame, value: str, key: str) -> DataFrame:
    """Rows, minimum and maximum of ``value`` and distinct ``key`` values per
    physical partition of ``df``, to find skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count("*").alias("rows"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.count_distinct(key).alias("distinct_keys"),
    )


# -- jobs -------------------------------------------------------------------


def silver_tables(s: Silver) -> dict[str, DataFrame]:
    """The silver tables the quality checks run over."""
    return {
        "customers": s.customers(),
        "orders": s.orders(),
        "order_items": s.lines(),
        "products": s.products(),
        "inventory": s.inventory(),
    }


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_report(silver_tables(Silver(spark, source_dir)))


def quarantine_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_orders(Silver(spark, source_dir).orders())


def contact_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contact_quality(Silver(spark, source_dir).customers())


def incomplete_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return incomplete_profiles(Silver(spark, source_dir).customers())


def batch_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_gate(Sources(spark, source_dir).orders)


AUDITED_TABLES = ("customers", "orders", "order_items", "products", "inventory", "stores")


def row_count_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    s = Silver(spark, source_dir)
    there = {t: path_exists(spark, f"{source_dir}/bronze_{t}.parquet") for t in AUDITED_TABLES}
    bronze = {t: src.table(f"bronze_{t}") if there[t] else None for t in AUDITED_TABLES}
    conformed = {
        "customers": s.customers, "orders": s.orders, "order_items": s.lines, "products": s.products,
        "inventory": s.inventory, "stores": s.stores,
    }
    silver = {t: table() if there[t] else None for t, table in conformed.items()}
    return row_count_audit({"bronze": bronze, "silver": silver}, AUDITED_TABLES)


def partition_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return partition_profile(Sources(spark, source_dir).order_items, "quantity", "product_id")



# -- reference SQL (DuckDB dialect) over the landed tables ------------------

from tillroll.plans.gold import _with_silver

CONTACT_QUALITY_SQL = _with_silver("""
SELECT customer_id, digits AS phone_digits,
       CASE WHEN length(digits) = 10 THEN 'valid' ELSE 'invalid (' || length(digits) || ' digits)' END AS phone_status,
       es AS email_status,
       CASE WHEN length(digits) = 10 AND es = 'valid' THEN 'clean' ELSE 'needs fix' END AS contact_status
FROM (SELECT customer_id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits,
             CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN 'missing @'
                  WHEN strpos(substr(email, strpos(email, '@') + 1), '.') > 0 THEN 'valid' ELSE 'invalid' END AS es
      FROM silver_customers)
""")

INCOMPLETE_PROFILES_SQL = _with_silver(r"""
SELECT customer_id, full_name, issue FROM (
  SELECT customer_id, full_name,
         CASE WHEN phone IS NULL OR regexp_replace(phone, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' THEN 'missing phone'
              WHEN email IS NULL OR NOT regexp_matches(email, '@.*\.') THEN 'invalid email'
              WHEN city IS NULL OR regexp_replace(city, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' THEN 'unknown city' END AS issue
  FROM silver_customers WHERE is_active
) WHERE issue IS NOT NULL
""")

QUARANTINE_ORDERS_SQL = _with_silver("""
SELECT order_id, len(reasons) > 0 AS is_rejected, reasons FROM (
  SELECT order_id, list_filter([
      CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
      CASE WHEN order_date IS NULL THEN 'missing order_date' END,
      CASE WHEN total_amount IS NULL THEN 'missing total_amount' END,
      CASE WHEN total_amount <= 0 THEN 'non-positive total_amount' END,
      CASE WHEN NOT coalesce(status IN ('pending', 'shipped', 'delivered', 'cancelled', 'returned'), false) THEN 'unknown status' END,
      CASE WHEN NOT coalesce(payment_method IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer', 'cash'), false)
           THEN 'unknown payment_method' END], lambda x: x IS NOT NULL) AS reasons
  FROM silver_orders
)
""")

BATCH_GATE_SQL = """
WITH per AS (
  SELECT _batch_id AS batch_id, MIN(_ingested_at) AS first_at, COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE bad) AS corrupt_rows,
         SUM(CAST(total_amount AS DECIMAL(28,10))) FILTER (WHERE NOT bad) AS valid
  FROM (SELECT *, (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) IS NULL
                  OR total_amount IS NULL OR total_amount <= 0 AS bad FROM bronze_orders)
  GROUP BY _batch_id
), seq AS (
  SELECT *, CAST(row_number() OVER (ORDER BY first_at, batch_id) AS INTEGER) AS batch_seq,
         (2 * corrupt_rows * 1000 + total_rows) // (2 * total_rows) AS tenths
  FROM per
), gated AS (
  SELECT *, MIN(CASE WHEN tenths > 400 THEN batch_seq END) OVER () AS first_fail FROM seq
)
SELECT batch_id, batch_seq,
       CASE WHEN skipped THEN NULL ELSE total_rows END AS total_rows,
       CASE WHEN skipped THEN NULL ELSE corrupt_rows END AS corrupt_rows,
       CASE WHEN skipped THEN NULL ELSE CAST(tenths AS DOUBLE) / 10 END AS corrupt_pct,
       CASE WHEN skipped THEN NULL ELSE CAST(ROUND(coalesce(valid, 0), 2) AS DOUBLE) END AS valid_amount,
       CASE WHEN skipped THEN 'skipped' WHEN tenths > 400 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT *, first_fail IS NOT NULL AND batch_seq > first_fail AS skipped FROM gated)
"""

REFERENCE_SQL = {
    "contact_quality": CONTACT_QUALITY_SQL,
    "incomplete_profiles": INCOMPLETE_PROFILES_SQL,
    "batch_gate": BATCH_GATE_SQL,
}

def _quality_sql() -> str:
    from tillroll.plans.gold import _INVENTORY

    rows = []
    for t, cols in NOT_NULL.items():
        for c in cols:
            rows.append((f"{t}.{c} not null", "not_null", f"(SELECT COUNT(*) FROM {t} WHERE {c} IS NULL)", "nulls"))
    for t, c in UNIQUE:
        # Rows minus distinct keys, with NULL counted as one key.
        dup = f"COUNT(*) - COUNT(DISTINCT {c}) - coalesce(MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0)"
        rows.append((f"{t}.{c} unique", "unique", f"(SELECT {dup} FROM {t})", "duplicates"))
    for child, fk, parent, pk in REFERENCES:
        rows.append((f"{child}.{fk} references {parent}", "references",
                     f"(SELECT COUNT(*) FROM {child} WHERE {fk} IS NULL OR {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))",
                     "orphans"))
    for t, c, op, bound in RANGES:
        rows.append((f"{t}.{c} {op} {bound}", "range", f"(SELECT COUNT(*) FROM {t} WHERE NOT ({c} {op} {bound}))", "rows out of range"))
    selects = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, '{kind}' AS check_type, CAST({expr} AS BIGINT) AS violations" for name, kind, expr, _ in rows
    )
    nouns = " ".join(f"WHEN '{name}' THEN '{noun}'" for name, _, _, noun in rows)
    body = f"""
WITH customers AS (SELECT * FROM silver_customers), orders AS (SELECT * FROM silver_orders),
order_items AS (SELECT * FROM silver_lines), products AS (SELECT * FROM silver_products), inventory AS ({_INVENTORY}),
checks AS ({selects})
SELECT check_name, check_type, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       violations || ' ' || CASE check_name {nouns} END AS detail
FROM checks
"""
    return _with_silver(body)


QUALITY_REPORT_SQL = _quality_sql()

def _row_count_audit_sql() -> str:
    from tillroll.plans.gold import SILVER_STORES_SQL, SILVER_INVENTORY_SQL

    silver = {
        "customers": "silver_customers", "orders": "silver_orders", "order_items": "silver_lines",
        "products": "silver_products", "inventory": f"({SILVER_INVENTORY_SQL})", "stores": f"({SILVER_STORES_SQL})",
    }
    parts = [f"SELECT 'bronze' AS layer, '{t}' AS table_name, COUNT(*) AS row_count, 'ok' AS status FROM bronze_{t}"
             for t in AUDITED_TABLES]
    parts += [f"SELECT 'silver', '{t}', COUNT(*), 'ok' FROM {silver[t]}" for t in AUDITED_TABLES]
    rows = "\nUNION ALL\n".join(parts)
    return _with_silver(f"""
WITH counts AS ({rows})
SELECT * FROM counts
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(SUM(row_count) AS BIGINT), 'ok' FROM counts
""")


ROW_COUNT_AUDIT_SQL = _row_count_audit_sql()

REFERENCE_SQL["row_count_audit"] = ROW_COUNT_AUDIT_SQL
