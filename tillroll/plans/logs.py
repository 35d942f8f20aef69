"""Web access logs and application logs, parsed as column expressions.

Log lines are rows of a table (``_source_file``, ``line_no``, ``line``), so
every parse runs on the executors, one pass per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import iso_date, strip_ws, words
from tillroll.sources.catalog import appended
from tillroll.sources.tables import Sources

# Combined log format: ip ident user [dd/MMM/yyyy:HH:mm:ss +hhmm]
# "METHOD path protocol" status bytes "referrer" "agent", nothing after.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$'
)
_SEP = "\u0001"
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Severity levels of the application log, lowest first.
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def parse_web_access_log(lines: DataFrame) -> DataFrame:
    """Typed request rows from combined-format lines; lines that do not match
    the format (blank, truncated, junk) give no row."""
    template = _SEP.join(f"${i}" for i in range(1, 12))
    fields = F.split(F.regexp_replace("line", ACCESS_LOG_PATTERN, template), _SEP)
    parsed = lines.where(F.col("line").rlike(ACCESS_LOG_PATTERN)).select(
        "_source_file", F.col("line_no").alias("line_num"), fields.alias("_f")
    )
    f = [F.col("_f")[i] for i in range(11)]
    return parsed.select(
        "_source_file",
        "line_num",
        f[0].alias("ip"),
        _dash_null(f[2]).alias("user"),
        f[3].alias("timestamp"),
        F.try_to_timestamp(f[3], F.lit(ACCESS_LOG_TIME_FORMAT)).alias("event_time"),
        f[4].alias("method"),
        f[5].alias("endpoint"),
        f[7].cast("int").alias("status_code"),
        _dash_null(f[8]).cast("double").alias("response_size"),
        _dash_null(f[9]).alias("referrer"),
        f[10].alias("user_agent"),
    )


def _log_tokens(lines: DataFrame) -> DataFrame:
    """Split stripped, non-blank lines into date, optional time, level and the
    tokens after the level; lines without a known level are dropped."""
    toks = lines.select("_source_file", "line_no", words(strip_ws("line")).alias("_t")).where(F.size("_t") > 0)
    has_time = F.coalesce(F.get("_t", 1).rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False))
    level = F.when(has_time, F.get("_t", 2)).otherwise(F.get("_t", 1))
    rest = F.when(has_time, F.slice("_t", 4, F.greatest(F.size("_t") - 3, F.lit(0)))).otherwise(
        F.slice("_t", 3, F.greatest(F.size("_t") - 2, F.lit(0)))
    )
    return toks.select(
        "_source_file",
        "line_no",
        iso_date(F.get("_t", 0)).alias("log_date"),
        F.when(has_time, F.get("_t", 1)).alias("log_time"),
        level.alias("level"),
        rest.alias("_rest"),
    ).where(F.col("level").isin(*LOG_LEVELS))


def _fields_map(tokens: Column) -> Column:
    """``key=value`` tokens (split at the first ``=``) as a map; a repeated key
    keeps its last value."""
    pairs = F.transform(
        F.filter(tokens, lambda t: F.instr(t, "=") > 0),
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"),
            F.substring(t, F.instr(t, "=") + 1, F.length(t)).alias("value"),
        ),
    )
    last_only = F.filter(
        pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["key"] == p["key"])
    )
    return F.map_from_entries(last_only)


def parse_app_log_fields(lines: DataFrame) -> DataFrame:
    """Date, optional time, level and the ``key=value`` fields of each line."""
    t = _log_tokens(lines)
    return t.select("_source_file", "line_no", "log_date", "log_time", "level", _fields_map(F.col("_rest")).alias("fields"))


def extract_error_lines(lines: DataFrame) -> DataFrame:
    """Lines that contain ``ERROR`` (case-sensitive), stripped."""
    return lines.where(F.col("line").contains("ERROR")).select("_source_file", "line_no", strip_ws("line").alias("text"))


def write_error_lines(errors: DataFrame, out_dir: str) -> None:
    """Write the selected texts, one per line, to a new text folder."""
    errors.select("text").write.mode("errorifexists").text(out_dir)


def log_level_summary(lines: DataFrame) -> DataFrame:
    """Lines per level, and ERROR messages ranked by frequency.

    The message is the text after the level with ``key=value`` tokens
    removed and spaces collapsed; ERROR messages are ranked densely by count.
    """
    t = _log_tokens(lines)
    per_level = t.groupBy("level").agg(F.count("*").alias("lines")).select(
        F.lit("level").alias("kind"), "level", F.lit(None).cast("string").alias("message"), "lines", F.lit(None).cast("int").alias("rank")
    )
    message = F.array_join(F.filter("_rest", lambda x: F.instr(x, "=") == 0), " ")
    per_message = t.where(F.col("level") == "ERROR").groupBy(message.alias("message")).agg(F.count("*").alias("lines"))
    # Dense ranks depend only on the distinct counts, and k distinct counts
    # need at least k(k+1)/2 lines, so this window stays small.
    counts = per_message.select("lines").distinct()
    count_rank = counts.select("lines", F.dense_rank().over(Window.orderBy(F.desc("lines"))).cast("int").alias("rank"))
    ranked = per_message.join(count_rank, "lines").select(
        F.lit("error_message").alias("kind"), F.lit("ERROR").alias("level"), "message", "lines", "rank"
    )
    return per_level.unionByName(ranked)


@appended("bronze.web_logs")
def parse_web_access_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_web_access_log(Sources(spark, source_dir).web_logs)


def parse_app_log_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_app_log_fields(Sources(spark, source_dir).app_logs)


def extract_error_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_error_lines(Sources(spark, source_dir).app_logs)


def log_level_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_level_summary(Sources(spark, source_dir).app_logs)


# -- reference SQL (DuckDB dialect) over the landed ``bronze_web_logs`` -----

PARSE_WEB_ACCESS_LOG_SQL = f"""
SELECT _source_file, line_no AS line_num, f.ip, nullif(f.usr, '-') AS user, f.ts AS timestamp,
       strptime(f.ts, '%d/%b/%Y:%H:%M:%S %z') AS event_time, f.method, f.endpoint,
       CAST(f.status AS INTEGER) AS status_code, CAST(nullif(f.bytes, '-') AS DOUBLE) AS response_size,
       nullif(f.referrer, '-') AS referrer, f.agent AS user_agent
FROM (SELECT _source_file, line_no,
             regexp_extract(line, '{ACCESS_LOG_PATTERN}',
                            ['ip', 'ident', 'usr', 'ts', 'method', 'endpoint', 'protocol', 'status', 'bytes', 'referrer', 'agent']) AS f
      FROM bronze_web_logs WHERE regexp_matches(line, '{ACCESS_LOG_PATTERN}'))
"""

REFERENCE_SQL = {"parse_web_access_log": PARSE_WEB_ACCESS_LOG_SQL}

_APP_TOKENS = r"""
SELECT _source_file, line_no, t,
       coalesce(regexp_full_match(t[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS has_time
FROM (SELECT _source_file, line_no,
             list_filter(string_split_regex(regexp_replace(line, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+'),
                         lambda w: w <> '') AS t
      FROM bronze_app_logs)
WHERE len(t) > 0
"""

_APP_LINES = f"""
SELECT _source_file, line_no, CASE WHEN has_time THEN t[3] ELSE t[2] END AS level,
       CASE WHEN has_time THEN t[4:] ELSE t[3:] END AS rest
FROM ({_APP_TOKENS})
WHERE (CASE WHEN has_time THEN t[3] ELSE t[2] END) IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
"""

EXTRACT_ERROR_LINES_SQL = r"""
SELECT _source_file, line_no, regexp_replace(line, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS text
FROM bronze_app_logs WHERE contains(line, 'ERROR')
"""

LOG_LEVEL_SUMMARY_SQL = f"""
WITH l AS ({_APP_LINES}),
m AS (SELECT array_to_string(list_filter(rest, lambda x: strpos(x, '=') = 0), ' ') AS message, COUNT(*) AS lines
      FROM l WHERE level = 'ERROR' GROUP BY 1)
SELECT 'level' AS kind, level, CAST(NULL AS VARCHAR) AS message, COUNT(*) AS lines, CAST(NULL AS INTEGER) AS rank FROM l GROUP BY level
UNION ALL
SELECT 'error_message', 'ERROR', message, lines, CAST(dense_rank() OVER (ORDER BY lines DESC) AS INTEGER) FROM m
"""

REFERENCE_SQL.update({
    "log_level_summary": LOG_LEVEL_SUMMARY_SQL,
})
