from datetime import datetime, timezone

from tillroll.plans.logs import log_level_summary, parse_app_log_fields, parse_web_access_log


def _lines(spark, lines):
    return spark.createDataFrame([("f.log", i + 1, l) for i, l in enumerate(lines)], "_source_file string, line_no long, line string")


def test_access_log_parses_valid_lines_only(spark):
    # Made-up access log lines, including junk and a truncated line.
    lines = [
        '203.0.113.7 - alice [01/Jan/2023:06:49:24 +0530] "POST /api/v1?x=1 HTTP/1.1" 302 38217 "https://r.example" "Agent/1.0"',
        '198.51.100.2 - - [02/Feb/2023:10:00:00 -0100] "get /x HTTP/1.0" 404 - "-" "-"',
        '198.51.100.2 - - [02/Feb/2023:10:00:00 -0100] "GET /x HTTP/1.0" 404',
        "",
        "### not a log line",
    ]
    rows = parse_web_access_log(_lines(spark, lines)).orderBy("line_num").collect()
    assert [r["line_num"] for r in rows] == [1, 2]
    a, b = rows
    assert (a["ip"], a["user"], a["method"], a["endpoint"], a["status_code"], a["response_size"]) == (
        "203.0.113.7", "alice", "POST", "/api/v1?x=1", 302, 38217.0)
    assert a["event_time"] == datetime(2023, 1, 1, 1, 19, 24, tzinfo=timezone.utc).replace(tzinfo=None)
    assert (b["user"], b["response_size"], b["referrer"], b["user_agent"], b["method"]) == (None, None, None, "-", "get")


def test_app_log_fields_keep_last_duplicate_and_split_at_first_equals(spark):
    lines = [
        "2023-01-03 01:20:07 INFO user_id=u1 retry=1 retry=2 query=a=b flag",
        "  2023-01-02 DEBUG action=login  ",
        "2023-01-02 21:20:15 ERROR Database connection refused",
        "2023-13-40 NOTICE x=1",
        "   ",
        "Traceback (most recent call last):",
    ]
    rows = parse_app_log_fields(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[0]["fields"] == {"user_id": "u1", "retry": "2", "query": "a=b"}
    assert rows[1]["log_time"] is None and rows[1]["level"] == "DEBUG"
    assert rows[2]["fields"] == {}
    summary = {(r["kind"], r["level"], r["message"]): (r["lines"], r["rank"]) for r in log_level_summary(_lines(spark, lines)).collect()}
    assert summary[("level", "INFO", None)] == (1, None)
    assert summary[("error_message", "ERROR", "Database connection refused")] == (1, 1)
