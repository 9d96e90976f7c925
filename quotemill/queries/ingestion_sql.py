"""DuckDB reference SQL for the ingestion queries."""

from quotemill.queries.common_sql import NEXT_LOAD_CTE, utc_date_expr

_NORMALISED_NAME_EXPR = "replace(lower(trim(split_part(name, '|', 1))), ' ', '_')"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"


def _parse_field_expr(name: str, pattern: str, sql_type: str) -> str:
    field_expr = f"trim(fields[list_position(names, '{name}')])"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN TRY_CAST({field_expr} AS {sql_type}) END"


def _parse_price_expr(name: str) -> str:
    price_expr = _parse_field_expr(name, _DECIMAL_PATTERN, "DOUBLE")
    return f"CASE WHEN isfinite({price_expr}) THEN {price_expr} END AS {name}"


PARSED_FILES_CTE = rf"""lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_number
    FROM (
        SELECT file_id, file_format, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS parts FROM landed_files)
    )
    WHERE NOT regexp_full_match(line, '\s*')
),
records AS (
    SELECT file_id, string_split(header.line, ',') AS headers,
        string_split(rtrim(data.line, chr(13)), ',') AS fields
    FROM lines header JOIN lines data USING (file_id, file_format)
    WHERE file_format = 'csv' AND header.line_number = 1 AND data.line_number > 1
    UNION ALL
    SELECT file_id, json_keys(object), json_extract_string(object, '$.*')
    FROM (
        SELECT file_id, CASE WHEN json_valid(line) THEN line END AS object
        FROM lines
        WHERE file_format = 'json'
    )
    WHERE json_type(object) = 'OBJECT'
),
parsed AS (
    SELECT file_format, file_id, symbol AS source_symbol, source_interval,
        timezone('UTC', {_parse_field_expr("date", _TIMESTAMP_PATTERN, "TIMESTAMP")}) AS date,
        {_parse_price_expr("open")}, {_parse_price_expr("high")}, {_parse_price_expr("low")}, {_parse_price_expr("close")},
        {_parse_price_expr("adj_close")}, {_parse_field_expr("volume", _INTEGER_PATTERN, "BIGINT")} AS volume,
        landed_ts AS ingestion_ts, {utc_date_expr("landed_ts")} AS ingestion_date
    FROM (SELECT *, [{_NORMALISED_NAME_EXPR} FOR name IN headers] AS names FROM records)
    JOIN landed_files USING (file_id)
    WHERE len(list_distinct(names)) = len(names)
)"""

CSV_ROWS = f"""
WITH {PARSED_FILES_CTE}
SELECT * EXCLUDE (file_format) FROM parsed WHERE file_format = 'csv'
"""

JSON_ROWS = f"""
WITH {PARSED_FILES_CTE}
SELECT * EXCLUDE (file_format) FROM parsed WHERE file_format = 'json'
"""

INCREMENTAL_BATCH = f"WITH {NEXT_LOAD_CTE} SELECT * FROM next_load"

HIGH_WATER_MARKS = f"""
WITH series AS (
    SELECT symbol, source_interval FROM source_bars
    UNION
    SELECT source_symbol, source_interval FROM raw_bars
),
loaded AS (
    SELECT source_symbol AS symbol, source_interval, count(*) AS raw_rows,
        {utc_date_expr("max(date)")} AS last_date
    FROM raw_bars
    GROUP BY ALL
)
SELECT symbol, source_interval, coalesce(raw_rows, 0) AS raw_rows, last_date,
    coalesce(last_date - 7, DATE '1999-01-01') AS fetch_start
FROM series LEFT JOIN loaded USING (symbol, source_interval)
WHERE symbol IS NOT NULL AND source_interval IS NOT NULL
"""

CORRECTIONS_OUTSIDE_OVERLAP = f"""
WITH logged AS (
    SELECT source_symbol AS symbol, {utc_date_expr("date")} AS date, close, volume
    FROM raw_bars
    WHERE source_interval = '1d'
),
readings AS (SELECT * FROM logged WHERE isfinite(close) AND volume >= 0),
periods AS (
    SELECT symbol, min(date) AS first_date, max(date) - 7 AS fetch_start FROM logged GROUP BY symbol
),
unseen AS (
    SELECT symbol, {utc_date_expr("date")} AS date, close, volume
    FROM source_bars
    WHERE source_interval = '1d' AND isfinite(close) AND volume >= 0
    EXCEPT
    SELECT * FROM readings
)
SELECT u.*, fetch_start,
    CASE WHEN EXISTS (SELECT 1 FROM readings r WHERE r.symbol = u.symbol AND r.date = u.date)
        THEN 'restated' ELSE 'missing' END AS reason
FROM unseen u JOIN periods USING (symbol)
WHERE date >= first_date AND date < fetch_start
"""

RUN_AUDIT = f"""
SELECT ingestion_run_id, count(*) AS row_count, count(DISTINCT source_symbol) AS symbol_count,
    count(DISTINCT (source_symbol, source_interval, date)) FILTER (
        source_symbol IS NOT NULL AND source_interval IS NOT NULL AND date IS NOT NULL
    ) AS bar_count,
    {utc_date_expr("min(date)")} AS first_date, {utc_date_expr("max(date)")} AS last_date,
    max(ingestion_ts) AS ingestion_ts
FROM raw_bars
GROUP BY ingestion_run_id
"""

RECENT_RAW_BARS = """
SELECT *
FROM raw_bars
WHERE source_symbol IS NOT NULL AND ingestion_date >= DATE '2026-01-01'
QUALIFY row_number() OVER (
    PARTITION BY source_symbol
    ORDER BY date DESC, ingestion_ts DESC, ingestion_run_id DESC, source_interval DESC, open DESC,
        high DESC, low DESC, close DESC, adj_close DESC, volume DESC, source_system DESC,
        ingestion_date DESC
) <= 100
"""

LAST_INGESTED_ROWS = """
SELECT *
FROM raw_bars
ORDER BY ingestion_ts DESC, date DESC, source_symbol DESC, source_interval DESC,
    ingestion_run_id DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC,
    source_system DESC, ingestion_date DESC
LIMIT 20
"""

EXACT_DAILY_GROWTH = """
WITH keyed AS (
    SELECT ingestion_date, source_symbol, (source_symbol, source_interval, date) AS bar
    FROM raw_bars
    WHERE ingestion_date IS NOT NULL AND source_symbol IS NOT NULL
        AND source_interval IS NOT NULL AND date IS NOT NULL
)
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT source_symbol) AS symbols,
    count(DISTINCT bar) AS bars,
    (SELECT count(DISTINCT bar) FROM keyed WHERE ingestion_date <= k.ingestion_date) AS bars_to_date
FROM keyed k
GROUP BY ingestion_date
"""
