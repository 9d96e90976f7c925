"""DuckDB reference SQL for the cleaning queries."""

from quotemill.queries.common_sql import (
    CLASSIFIED_CTE,
    MERGED_CTE,
    DEDUPLICATED_CTE,
    utc_date_expr,
)

MERGED_BARS = f"WITH {MERGED_CTE} SELECT * FROM merged"

REJECTED_BARS = f"""
WITH {CLASSIFIED_CTE}
SELECT * EXCLUDE (bar_ts), false AS is_valid
FROM classified
WHERE source_interval = '1d' AND quality_issue IS NOT NULL
"""

REPLAYED_WEEKS = f"""
WITH {DEDUPLICATED_CTE},
weekly AS (
    SELECT symbol, date, CAST(date_trunc('week', {utc_date_expr("ingestion_ts")}) AS DATE) AS week_start,
        count(*) AS deliveries
    FROM valid
    WHERE ingestion_ts IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT week_start, CAST(sum(deliveries) AS BIGINT) AS batch_rows,
        count(*) FILTER (week_start = first_week) AS inserted_keys,
        count(*) FILTER (week_start > first_week) AS updated_keys
    FROM (SELECT *, min(week_start) OVER (PARTITION BY symbol, date) AS first_week FROM weekly)
    GROUP BY week_start
)
SELECT *, CAST(sum(inserted_keys) OVER (ORDER BY week_start) AS BIGINT) AS table_rows FROM weeks
"""

VALIDATION_COUNTS = f"""
WITH {CLASSIFIED_CTE}
SELECT source_system, source_interval, count(*) AS total_rows,
    count(*) FILTER (quality_issue IS NULL) AS valid_rows, count(quality_issue) AS rejected_rows
FROM classified
GROUP BY ALL
"""

NON_POSITIVE_PRICES = f"""
WITH {DEDUPLICATED_CTE}
SELECT symbol, date, open, high, low, close, ingestion_run_id,
    'price_not_positive' AS quality_issue
FROM valid
WHERE NOT (open > 0 AND high > 0 AND low > 0 AND close > 0)
"""

BARS_AS_OF = f"""
WITH {DEDUPLICATED_CTE}
SELECT * EXCLUDE (age)
FROM versions
WHERE ingestion_ts <= TIMESTAMPTZ '2026-01-28 12:00:00+00'
QUALIFY age = min(age) OVER (PARTITION BY symbol, date)
"""

VERSION_HISTORY = f"""
WITH {DEDUPLICATED_CTE},
readings AS (
    SELECT *, (open, high, low, close, adj_close, volume) AS reading
    FROM versions
    WHERE ingestion_ts IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY symbol, date, ingestion_ts)
),
changes AS (
    SELECT *
    FROM readings
    QUALIFY reading IS DISTINCT FROM
        lag(reading) OVER (PARTITION BY symbol, date ORDER BY ingestion_ts)
)
SELECT symbol, date, row_number() OVER bar AS version, open, high, low, close, adj_close, volume,
    ingestion_ts AS valid_from, lead(ingestion_ts) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY symbol, date ORDER BY ingestion_ts)
"""

CHANGE_FEED = f"""
WITH {MERGED_CTE}
SELECT symbol, date, CASE WHEN s.close IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    [name FOR name IN [
        CASE WHEN t.open <> s.open THEN 'open' END,
        CASE WHEN t.high <> s.high THEN 'high' END,
        CASE WHEN t.low <> s.low THEN 'low' END,
        CASE WHEN t.close <> s.close THEN 'close' END,
        CASE WHEN s.close IS NOT NULL AND t.adj_close IS DISTINCT FROM s.adj_close
            THEN 'adj_close' END,
        CASE WHEN t.volume <> s.volume THEN 'volume' END
    ] IF name IS NOT NULL] AS changed_columns,
    s.close AS old_close, t.close AS new_close, s.volume AS old_volume, t.volume AS new_volume,
    t.ingestion_ts
FROM taken t LEFT JOIN daily_bars s USING (symbol, date)
WHERE (t.open, t.high, t.low, t.close, t.adj_close, t.volume)
    IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.adj_close, s.volume)
"""

UNREPAIRED_REJECTS = f"""
WITH {CLASSIFIED_CTE}
SELECT symbol, date, count(*) AS attempts, list_sort(list(DISTINCT quality_issue)) AS issues,
    max(ingestion_ts) AS last_attempt_ts
FROM classified ANTI JOIN daily_bars USING (symbol, date)
WHERE source_interval = '1d' AND symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
HAVING count(quality_issue) = count(*)
"""
