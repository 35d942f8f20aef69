from datetime import date, datetime
from decimal import Decimal

from tillroll.plans.api import api_call_outcomes, collect_catalog_pages, flatten_country_documents
from tillroll.plans.staff import payroll, staff_reporting_levels

API_SCHEMA = ("request_id long, endpoint string, request_key string, page int, http_status int, attempt int, "
              "fetched_at timestamp, body string, error string")


def test_catalog_stops_at_first_empty_page_and_uses_latest_fetch(spark):
    t = datetime(2024, 1, 1)
    rows = [
        (1, "catalog", "c1", 1, 200, 1, t, '{"items": [{"product_id": "P1", "price": 1.5}]}', None),
        (2, "catalog", "c1", 2, 200, 1, t, '{"items": [{"product_id": "P2", "price": 2.0}]}', None),
        (3, "catalog", "c1", 2, 200, 2, datetime(2024, 1, 2), '{"items": [{"product_id": "P3", "price": 3.0}]}', None),
        (4, "catalog", "c1", 3, 200, 1, t, '{"items": []}', None),
        (5, "catalog", "c1", 4, 200, 1, t, '{"items": [{"product_id": "P9", "price": 9.0}]}', None),
        (6, "catalog", "c2", 1, 200, 1, t, "not json", None),
    ]
    got = [(r["crawl"], r["page"], r["position"], r["product_id"]) for r in collect_catalog_pages(spark.createDataFrame(rows, API_SCHEMA)).orderBy("page").collect()]
    assert got == [("c1", 1, 0, "P1"), ("c1", 2, 0, "P3")]


def test_call_outcomes_follow_the_retry_policy(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "users", "a", None, 200, 1, t, "{}", None), (2, "users", "b", None, 429, 1, t, None, "HTTP 429"),
            (3, "users", "c", None, None, 4, t, None, "timeout"), (4, "posts", "d", None, 404, 1, t, None, "HTTP 404")]
    got = {r["request_key"]: (r["outcome"], r["error_type"]) for r in api_call_outcomes(spark.createDataFrame(rows, API_SCHEMA)).collect()}
    assert got == {"a": ("ok", None), "b": ("retry", "rate_limited"), "c": ("dead_letter", "timeout"), "d": ("dead_letter", "client_error")}


def test_country_documents_flatten_with_sorted_keys(spark):
    body = '{"name": {"common": "Ruritania"}, "capital": [], "currencies": {"ZZZ": {"name": "z"}, "AAA": {"name": "a"}}, "languages": {"rt": "Ruritan", "en": "English"}}'
    df = spark.createDataFrame([(1, "countries", "RU", None, 200, 1, datetime(2024, 1, 1), body, None)], API_SCHEMA)
    r = flatten_country_documents(df).first()
    assert (r["capital"], r["currency_code"], r["currency_name"], r["languages"], r["population"]) == (None, "AAA", "a", "English, Ruritan", 0)


def test_reporting_levels_handle_roots_breaks_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6)]
    staff = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = {r["emp_id"]: (r["level"], r["top_id"], r["chain_status"]) for r in staff_reporting_levels(staff).collect()}
    assert got[1] == (0, 1, "root")
    assert got[3] == (2, 1, "complete")
    assert got[4] == (0, 4, "broken") and got[5] == (1, 4, "broken")
    assert got[6][2] == "cycle" and got[6][1] == 7


def test_payroll_counts_whole_months_and_skipped_rows(spark):
    staff = spark.createDataFrame(
        [(1, Decimal("1000.00"), date(2024, 11, 15)), (2, None, date(2020, 1, 1)), (3, Decimal("500.00"), date(2025, 3, 1))],
        "emp_id long, salary decimal(10,2), hire_date date",
    )
    got = {(r["kind"], r["emp_id"]): r for r in payroll(staff, date(2025, 1, 1)).collect()}
    assert got[("employee", 1)]["months_worked"] == 1 and float(got[("employee", 1)]["pay"]) == 1000.0
    assert got[("employee", 3)]["months_worked"] == 0
    assert got[("total", None)]["skipped"] == 1 and float(got[("total", None)]["pay"]) == 1000.0
