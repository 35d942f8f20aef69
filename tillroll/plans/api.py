"""Landed partner-API calls: payload flattening, retry outcomes and crawls.

Bodies are parsed once into Spark's variant type (``try_parse_json``); a
body that is not valid JSON parses to NULL and drops out. Nested fields are
read with ``try_variant_get``, so a missing path or a wrong type is NULL, not
an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import pct, words
from tillroll.sources.tables import Sources

# Retry policy of the API client: these statuses (and a timeout, NULL) are
# retried up to MAX_ATTEMPTS attempts; any other non-200 status fails at once.
RETRYABLE_STATUSES = (429,)
MAX_ATTEMPTS = 4


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def ok_payloads(api: DataFrame, endpoint: str) -> DataFrame:
    """Successful calls of one endpoint whose body is valid JSON, with the
    parsed body in ``_v``."""
    return (
        api.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200))
        .withColumn("_v", F.try_parse_json("body"))
        .where(F.col("_v").isNotNull())
    )


def live_weather_current(api: DataFrame) -> DataFrame:
    """Current conditions of each successful live-weather call: position,
    temperature, humidity, wind, weather code and reading time."""
    p = ok_payloads(api, "weather/current")
    v = F.col("_v")
    return p.select(
        "request_id",
        F.col("request_key").alias("city"),
        _get(v, "$.latitude", "double").alias("lat"),
        _get(v, "$.longitude", "double").alias("lon"),
        _get(v, "$.current.temperature_2m", "double").alias("temp_c"),
        _get(v, "$.current.relative_humidity_2m", "double").alias("humidity_pct"),
        _get(v, "$.current.wind_speed_10m", "double").alias("wind_kmh"),
        _get(v, "$.current.weather_code", "int").alias("weather_code"),
        _get(v, "$.current.time", "string").alias("recorded_at"),
        "fetched_at",
    )


def live_weather_daily(api: DataFrame) -> DataFrame:
    """One row per response and forecast day, pairing the parallel daily arrays
    by position; a shorter array gives NULL at the missing positions."""
    p = ok_payloads(api, "weather/current")
    v = F.col("_v")
    daily = p.select(
        "request_id",
        F.col("request_key").alias("city"),
        F.arrays_zip(
            F.coalesce(_get(v, "$.daily.time", "array<string>"), F.array().cast("array<string>")).alias("d"),
            F.coalesce(_get(v, "$.daily.temperature_2m_max", "array<double>"), F.array().cast("array<double>")).alias("hi"),
            F.coalesce(_get(v, "$.daily.temperature_2m_min", "array<double>"), F.array().cast("array<double>")).alias("lo"),
        ).alias("_days"),
    )
    return daily.select("request_id", "city", F.posexplode("_days").alias("day_index", "_day")).select(
        "request_id",
        "city",
        F.col("day_index").cast("int").alias("day_index"),
        F.try_to_date(F.col("_day.d"), "yyyy-MM-dd").alias("forecast_date"),
        F.col("_day.hi").alias("temp_max_c"),
        F.col("_day.lo").alias("temp_min_c"),
    )


def parse_post_json(api: DataFrame) -> DataFrame:
    """Typed fields of each landed post payload, its title's word count, and the
    post rendered back to compact JSON (keys id, userId, title)."""
    p = ok_payloads(api, "posts")
    v = F.col("_v")
    title = _get(v, "$.title", "string")
    post = p.select(
        "request_id",
        _get(v, "$.id", "bigint").alias("post_id"),
        _get(v, "$.userId", "bigint").alias("user_id"),
        title.alias("title"),
        _get(v, "$.body", "string").alias("body"),
    )
    return post.select(
        "*",
        F.when(F.col("title").isNotNull(), F.size(words(F.col("title")))).cast("int").alias("title_words"),
        F.to_json(
            F.struct(F.col("post_id").alias("id"), F.col("user_id").alias("userId"), "title"), {"ignoreNullFields": "false"}
        ).alias("post_json"),
    )


def flatten_user_documents(api: DataFrame) -> DataFrame:
    """Name, e-mail, city and company of each landed user payload; missing values
    default to ``N/A``."""
    p = ok_payloads(api, "users")
    v = F.col("_v")
    na = F.lit("N/A")
    return p.select(
        "request_id",
        _get(v, "$.id", "bigint").alias("user_id"),
        _get(v, "$.name", "string").alias("name"),
        F.coalesce(_get(v, "$.email", "string"), na).alias("email"),
        F.coalesce(_get(v, "$.address.city", "string"), na).alias("city"),
        F.coalesce(_get(v, "$.company.name", "string"), na).alias("company"),
        "fetched_at",
    )


def flatten_country_documents(api: DataFrame) -> DataFrame:
    """Common name, first capital, first currency (by code) and the languages (by
    key, joined) of each country payload; population defaults to 0."""
    p = ok_payloads(api, "countries")
    v = F.col("_v")
    currencies = _get(v, "$.currencies", "map<string, struct<name: string>>")
    first_code = F.array_min(F.map_keys(currencies))
    languages = F.map_entries(_get(v, "$.languages", "map<string, string>"))
    joined = F.array_join(F.transform(F.array_sort(languages), lambda e: e["value"]), ", ")
    return p.select(
        "request_id",
        F.col("request_key").alias("country_code"),
        _get(v, "$.name.common", "string").alias("common_name"),
        F.get(_get(v, "$.capital", "array<string>"), 0).alias("capital"),
        first_code.alias("currency_code"),
        F.element_at(currencies, first_code)["name"].alias("currency_name"),
        F.when(F.size(languages) > 0, joined).alias("languages"),
        F.coalesce(_get(v, "$.population", "bigint"), F.lit(0).cast("bigint")).alias("population"),
    )


def _is_retryable(status: Column) -> Column:
    return status.isNull() | status.isin(*RETRYABLE_STATUSES) | status.between(500, 599)


def api_call_outcomes(api: DataFrame) -> DataFrame:
    """Each landed call as ``ok``, ``retry`` (a retryable failure with attempts
    left) or ``dead_letter``, with the kind of error."""
    return _with_outcome(api).select("request_id", "endpoint", "request_key", "outcome", "error_type", "error")


def _with_outcome(api: DataFrame) -> DataFrame:
    s = F.col("http_status")
    outcome = (
        F.when(s == 200, "ok")
        .when(_is_retryable(s) & (F.col("attempt") < MAX_ATTEMPTS), "retry")
        .otherwise("dead_letter")
    )
    error_type = (
        F.when(s == 200, F.lit(None))
        .when(s.isNull(), "timeout")
        .when(s == 429, "rate_limited")
        .when(s.between(500, 599), "server_error")
        .otherwise("client_error")
    )
    return api.withColumns({"outcome": outcome, "error_type": error_type})


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful calls and dead letters, as two tables."""
    return outcomes.where(F.col("outcome") == "ok"), outcomes.where(F.col("outcome") == "dead_letter")


def collect_catalog_pages(api: DataFrame) -> DataFrame:
    """Each crawl's records from its numbered pages up to the first empty page.

    A page fetched more than once counts with its latest fetch. The stop page
    is a per-crawl minimum, so each crawl is resolved by aggregates and one
    join, never by walking pages in order.
    """
    p = ok_payloads(api, "catalog")
    items = _get(F.col("_v"), "$.items", "array<struct<product_id: string, price: double>>")
    pages = p.select(F.col("request_key").alias("crawl"), "page", "fetched_at", "request_id", items.alias("items"))
    latest = pages.groupBy("crawl", "page").agg(
        F.max_by("items", F.struct("fetched_at", "request_id")).alias("items")
    )
    stops = latest.where(F.coalesce(F.size("items"), F.lit(0)) == 0).groupBy("crawl").agg(F.min("page").alias("_stop"))
    kept = latest.join(stops, "crawl", "left").where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
    return kept.select("crawl", "page", F.posexplode("items").alias("position", "_it")).select(
        "crawl",
        F.col("page").cast("int").alias("page"),
        F.col("position").cast("int").alias("position"),
        F.col("_it.product_id").alias("product_id"),
        F.col("_it.price").alias("price"),
    )


def enrich_posts_with_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each post's author, resolving every author once from the latest
    user payload (greatest ``fetched_at``, then ``request_id``)."""
    latest = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max_by(F.struct("name", "email", "city", "company"), F.struct("fetched_at", "request_id")).alias("_u")
    )
    return posts.join(latest, "user_id", "left").select(
        "request_id",
        "post_id",
        "user_id",
        "title",
        F.col("_u.name").alias("author_name"),
        F.col("_u.email").alias("author_email"),
        F.col("_u.city").alias("author_city"),
        F.col("_u.company").alias("author_company"),
    )


def api_endpoint_health(api: DataFrame) -> DataFrame:
    """Per endpoint: calls, successes and success rate, dead letters, mean
    attempts and distinct keys."""
    return _with_outcome(api).groupBy("endpoint").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("outcome") == "ok").alias("ok_calls"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters"),
        F.avg("attempt").alias("_avg_attempt"),
        F.count_distinct("request_key").alias("distinct_keys"),
    ).select(
        "endpoint",
        "calls",
        "ok_calls",
        "dead_letters",
        pct("ok_calls", "calls").alias("success_pct"),
        F.round(F.col("_avg_attempt").cast("decimal(38,10)"), 2).cast("double").alias("avg_attempts"),
        "distinct_keys",
    )


def top_word_per_user(posts: DataFrame) -> DataFrame:
    """Each author's most frequent title word, ignoring case; a tie goes to
    the word seen first (by ``request_id``, then position in the title)."""
    w = posts.where(F.col("title").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "request_id", F.posexplode(words(F.lower("title"))).alias("pos", "word")
    )
    per_word = w.groupBy("user_id", "word").agg(
        F.count("*").alias("count"), F.min(F.struct("request_id", "pos")).alias("_first")
    )
    best = per_word.groupBy("user_id").agg(
        F.min(F.struct((-F.col("count")).alias("_neg"), F.col("_first"), F.col("word"))).alias("_b")
    )
    return best.select("user_id", F.col("_b.word").alias("top_word"), (-F.col("_b._neg")).alias("count"))


def live_weather_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_weather_current(Sources(spark, source_dir).api_responses)


def live_weather_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_weather_daily(Sources(spark, source_dir).api_responses)


def parse_post_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_post_json(Sources(spark, source_dir).api_responses)


def flatten_user_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_user_documents(Sources(spark, source_dir).api_responses)


def flatten_country_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_country_documents(Sources(spark, source_dir).api_responses)


def api_call_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return api_call_outcomes(Sources(spark, source_dir).api_responses)


def collect_catalog_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return collect_catalog_pages(Sources(spark, source_dir).api_responses)


def enrich_posts_with_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    api = Sources(spark, source_dir).api_responses
    return enrich_posts_with_users(parse_post_json(api), flatten_user_documents(api))


def api_endpoint_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return api_endpoint_health(Sources(spark, source_dir).api_responses)


def top_word_per_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_word_per_user(parse_post_json(Sources(spark, source_dir).api_responses))



# -- reference SQL (DuckDB dialect) over the landed ``api_responses`` -------

API_CALL_OUTCOMES_SQL = """
SELECT request_id, endpoint, request_key,
       CASE WHEN http_status = 200 THEN 'ok'
            WHEN (http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599) AND attempt < 4 THEN 'retry'
            ELSE 'dead_letter' END AS outcome,
       CASE WHEN http_status = 200 THEN NULL WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'client_error' END AS error_type,
       error
FROM api_responses
"""

FLATTEN_USER_DOCUMENTS_SQL = """
SELECT request_id, CAST(json_extract(body, '$.id') AS BIGINT) AS user_id, json_extract_string(body, '$.name') AS name,
       coalesce(json_extract_string(body, '$.email'), 'N/A') AS email,
       coalesce(json_extract_string(body, '$.address.city'), 'N/A') AS city,
       coalesce(json_extract_string(body, '$.company.name'), 'N/A') AS company, fetched_at
FROM api_responses WHERE endpoint = 'users' AND http_status = 200 AND json_valid(body)
"""

REFERENCE_SQL = {
    "flatten_user_documents": FLATTEN_USER_DOCUMENTS_SQL,
}

LIVE_WEATHER_CURRENT_SQL = """
SELECT request_id, request_key AS city,
       TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS lat, TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS lon,
       TRY_CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) AS temp_c,
       TRY_CAST(json_extract(body, '$.current.relative_humidity_2m') AS DOUBLE) AS humidity_pct,
       TRY_CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) AS wind_kmh,
       TRY_CAST(json_extract(body, '$.current.weather_code') AS INTEGER) AS weather_code,
       json_extract_string(body, '$.current.time') AS recorded_at, fetched_at
FROM api_responses WHERE endpoint = 'weather/current' AND http_status = 200 AND json_valid(body)
"""

LIVE_WEATHER_DAILY_SQL = """
WITH d AS (
  SELECT request_id, request_key AS city,
         coalesce(CAST(json_extract(body, '$.daily.time') AS VARCHAR[]), []) AS t,
         coalesce(CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]), []) AS hi,
         coalesce(CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]), []) AS lo
  FROM api_responses WHERE endpoint = 'weather/current' AND http_status = 200 AND json_valid(body)
)
SELECT request_id, city, CAST(i - 1 AS INTEGER) AS day_index,
       CASE WHEN regexp_full_match(t[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t[i] AS DATE) END AS forecast_date,
       hi[i] AS temp_max_c, lo[i] AS temp_min_c
FROM d, range(1, greatest(len(t), len(hi), len(lo)) + 1) AS r(i)
"""

REFERENCE_SQL.update({
    "live_weather_current": LIVE_WEATHER_CURRENT_SQL,
    "live_weather_daily": LIVE_WEATHER_DAILY_SQL,
})

_POSTS = r"""
SELECT request_id, CAST(json_extract(body, '$.id') AS BIGINT) AS post_id, CAST(json_extract(body, '$.userId') AS BIGINT) AS user_id,
       json_extract_string(body, '$.title') AS title
FROM api_responses WHERE endpoint = 'posts' AND http_status = 200 AND json_valid(body)
"""

TOP_WORD_PER_USER_SQL = f"""
WITH w AS (
  SELECT user_id, request_id, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word
  FROM (SELECT user_id, request_id,
               list_filter(string_split_regex(lower(title), '[\\s\\x{{00A0}}]+'), lambda x: x <> '') AS ws
        FROM ({_POSTS}) WHERE title IS NOT NULL AND user_id IS NOT NULL)
), c AS (
  SELECT user_id, word, COUNT(*) AS n, MIN(request_id * 100000 + pos) AS first_seen FROM w GROUP BY user_id, word
)
SELECT user_id, word AS top_word, n AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_seen) AS k FROM c
) WHERE k = 1
"""

COLLECT_CATALOG_PAGES_SQL = """
WITH p AS (
  SELECT request_key AS crawl, page, CAST(json_extract(body, '$.items') AS STRUCT(product_id VARCHAR, price DOUBLE)[]) AS items
  FROM api_responses WHERE endpoint = 'catalog' AND http_status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key, page ORDER BY fetched_at DESC, request_id DESC) = 1
), s AS (
  SELECT crawl, MIN(page) AS stop FROM p WHERE coalesce(len(items), 0) = 0 GROUP BY crawl
)
SELECT crawl, CAST(page AS INTEGER) AS page, CAST(pos - 1 AS INTEGER) AS position, items[pos].product_id AS product_id,
       items[pos].price AS price
FROM (SELECT p.*, generate_subscripts(p.items, 1) AS pos FROM p LEFT JOIN s USING (crawl) WHERE s.stop IS NULL OR p.page < s.stop)
"""

API_ENDPOINT_HEALTH_SQL = """
SELECT endpoint, COUNT(*) AS calls, COUNT(*) FILTER (WHERE http_status = 200) AS ok_calls,
       COUNT(*) FILTER (WHERE coalesce(http_status <> 200, true)
                          AND NOT ((http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599) AND attempt < 4))
         AS dead_letters,
       CAST((2 * 1000 * COUNT(*) FILTER (WHERE http_status = 200) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS success_pct,
       CAST((2 * 100 * SUM(attempt) + COUNT(attempt)) // (2 * COUNT(attempt)) AS DOUBLE) / 100 AS avg_attempts,
       COUNT(DISTINCT request_key) AS distinct_keys
FROM api_responses GROUP BY endpoint
"""

REFERENCE_SQL.update({
    "top_word_per_user": TOP_WORD_PER_USER_SQL,
    "collect_catalog_pages": COLLECT_CATALOG_PAGES_SQL,
    "api_endpoint_health": API_ENDPOINT_HEALTH_SQL,
})

ENRICH_POSTS_WITH_USERS_SQL = f"""
WITH u AS (
  SELECT * FROM ({FLATTEN_USER_DOCUMENTS_SQL}) WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT p.request_id, p.post_id, p.user_id, p.title, u.name AS author_name, u.email AS author_email, u.city AS author_city,
       u.company AS author_company
FROM ({_POSTS}) p LEFT JOIN u ON u.user_id = p.user_id
"""

REFERENCE_SQL["enrich_posts_with_users"] = ENRICH_POSTS_WITH_USERS_SQL

PARSE_POST_JSON_SQL = r"""
SELECT request_id, post_id, user_id, title, body,
       CAST(CASE WHEN title IS NOT NULL THEN len(list_filter(string_split_regex(title, '[\s\x{00A0}]+'), lambda x: x <> '')) END
            AS INTEGER) AS title_words,
       CAST(json_object('id', post_id, 'userId', user_id, 'title', title) AS VARCHAR) AS post_json
FROM (SELECT request_id, TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS post_id,
             TRY_CAST(json_extract(body, '$.userId') AS BIGINT) AS user_id, json_extract_string(body, '$.title') AS title,
             json_extract_string(body, '$.body') AS body
      FROM api_responses WHERE endpoint = 'posts' AND http_status = 200 AND json_valid(body))
"""

FLATTEN_COUNTRY_DOCUMENTS_SQL = """
WITH c AS (
  SELECT request_id, request_key, body, list_sort(json_keys(body, '$.currencies')) AS codes,
         list_sort(json_keys(body, '$.languages')) AS langs
  FROM api_responses WHERE endpoint = 'countries' AND http_status = 200 AND json_valid(body)
)
SELECT request_id, request_key AS country_code, json_extract_string(body, '$.name.common') AS common_name,
       json_extract_string(body, '$.capital[0]') AS capital, codes[1] AS currency_code,
       json_extract_string(json_extract(body, '$.currencies'), '$."' || codes[1] || '".name') AS currency_name,
       CASE WHEN len(langs) > 0 THEN
         array_to_string(list_transform(langs, lambda k: json_extract_string(json_extract(body, '$.languages'), '$."' || k || '"')), ', ')
       END AS languages,
       coalesce(TRY_CAST(json_extract(body, '$.population') AS BIGINT), 0) AS population
FROM c
"""

REFERENCE_SQL.update({
    "parse_post_json": PARSE_POST_JSON_SQL,
    "flatten_country_documents": FLATTEN_COUNTRY_DOCUMENTS_SQL,
})
