"""Common table expressions (CTEs) and predicates shared by the reference SQL modules."""

CLOCK = "TIMESTAMPTZ '2026-02-20 23:00:00+00'"


def utc_date_expr(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def month_start(date_expr: str) -> str:
    """Return a SQL expression for midnight UTC on the first day of a date's month."""
    return f"timezone('UTC', CAST(date_trunc('month', {date_expr}) AS TIMESTAMP))"


CONFORMED_CTE = f"""conformed AS (
    SELECT source_symbol AS symbol, {utc_date_expr("date")} AS date,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
        volume, source_system, source_interval, ingestion_ts, ingestion_date, ingestion_run_id,
        raw_bars.date AS bar_ts
    FROM raw_bars
)"""

CLASSIFIED_CTE = f"""{CONFORMED_CTE},
classified AS (
    SELECT *, CASE
        WHEN symbol IS NULL THEN 'symbol_null'
        WHEN date IS NULL THEN 'date_null'
        WHEN open IS NULL THEN 'open_null'
        WHEN high IS NULL THEN 'high_null'
        WHEN low IS NULL THEN 'low_null'
        WHEN close IS NULL THEN 'close_null'
        WHEN volume IS NULL THEN 'volume_null'
        WHEN high < low THEN 'high_lt_low'
        WHEN volume < 0 THEN 'volume_negative'
    END AS quality_issue
    FROM conformed
)"""

DEDUPLICATED_CTE = f"""{CLASSIFIED_CTE},
valid AS (
    SELECT * EXCLUDE (bar_ts, quality_issue)
    FROM classified
    WHERE source_interval = '1d' AND quality_issue IS NULL
),
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY ingestion_ts DESC, ingestion_run_id DESC, open DESC, high DESC, low DESC,
            close DESC, adj_close DESC, volume DESC, source_system DESC, ingestion_date DESC
    ) AS age
    FROM valid
),
winners AS (SELECT * EXCLUDE (age) FROM versions WHERE age = 1)"""

MERGED_CTE = f"""{DEDUPLICATED_CTE},
taken AS (
    SELECT w.* FROM winners w LEFT JOIN daily_bars s USING (symbol, date)
    WHERE s.close IS NULL OR w.ingestion_ts >= s.ingestion_ts
),
merged AS (
    SELECT * FROM taken
    UNION ALL
    SELECT * FROM daily_bars ANTI JOIN taken USING (symbol, date)
)"""

NEXT_LOAD_CTE = f"""marks AS (
    SELECT source_symbol AS symbol, source_interval, {utc_date_expr("max(date)")} AS last_date
    FROM raw_bars
    GROUP BY ALL
),
next_load AS (
    SELECT date, adj_close, close, high, low, open, volume, symbol AS source_symbol,
        'market_feed' AS source_system, source_interval,
        'interactive-20260220T230000000000Z' AS ingestion_run_id,
        {CLOCK} AS ingestion_ts, DATE '2026-02-20' AS ingestion_date
    FROM source_bars LEFT JOIN marks USING (symbol, source_interval)
    WHERE symbol IS NOT NULL AND source_interval IS NOT NULL
        AND {utc_date_expr("date")} >= coalesce(last_date - 7, DATE '1999-01-01')
)"""

INDICATOR_COLUMNS = (
    "daily_return_pct, sma_20, sma_50, avg_volume_20, volatility_20d_pct"
)


def build_indicators_cte(bars_table: str) -> str:
    """Build the ``returns`` and ``indicators`` CTEs, adding daily indicators to ``bars_table``."""
    return f"""returns AS (
    SELECT *, (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100
        AS daily_return_pct
    FROM {bars_table}
),
indicators AS (
    SELECT *, avg(close) OVER last_20 AS sma_20, avg(close) OVER last_50 AS sma_50,
        avg(volume) OVER last_20 AS avg_volume_20,
        stddev_samp(daily_return_pct) OVER last_20 AS volatility_20d_pct
    FROM returns
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
        last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
)"""


def build_monthly_bars_cte(bars_table: str) -> str:
    """Build the ``months`` CTE, which aggregates ``bars_table`` into monthly bars."""
    return f"""months AS (
    SELECT *, (month_close / nullif(month_open, 0) - 1) * 100 AS month_return_pct
    FROM (
        SELECT symbol, {month_start("date")} AS month_start, arg_min(open, date) AS month_open,
            max(high) AS month_high, min(low) AS month_low, arg_max(close, date) AS month_close,
            CAST(sum(volume) AS BIGINT) AS month_volume
        FROM {bars_table}
        GROUP BY ALL
    )
)"""


SESSIONS_CTE = """spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_bars GROUP BY symbol
),
sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session_number
    FROM (
        SELECT CAST(unnest(range(min(first_date), max(last_date) + 1000, INTERVAL 1 DAY)) AS DATE)
            AS date
        FROM spans
    )
    WHERE isodow(date) < 6 AND date NOT IN (SELECT date FROM holidays)
),
future_sessions AS (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS horizon_day, last_date,
        date AS forecast_date
    FROM spans JOIN sessions ON date > last_date
    QUALIFY horizon_day <= 30
),
missing AS (
    SELECT *
    FROM (
        SELECT symbol, date, session_number
        FROM spans JOIN sessions ON date BETWEEN first_date AND last_date
    ) ANTI JOIN daily_bars USING (symbol, date)
)"""

IS_VALID_FORECAST = """coalesce(
    isfinite(pred_close) AND isfinite(pred_low_80) AND isfinite(pred_high_80)
        AND pred_close > 0 AND pred_low_80 <= pred_high_80,
    false
)"""

PATHS_CTE = f"""paths AS (
    SELECT symbol, count(*) AS forecast_rows, count(*) FILTER (NOT {IS_VALID_FORECAST}) AS bad_rows,
        max(horizon_day) AS forecast_horizon,
        stddev_samp(pred_close) FILTER (isfinite(pred_close)) AS pred_std
    FROM forecast_batch
    GROUP BY symbol
),
published AS (SELECT * FROM paths WHERE bad_rows = 0)"""

SCORED_CTE = f"""scored AS (
    SELECT h.*, close AS actual_close, close - pred_close AS error,
        close BETWEEN pred_low_80 AND pred_high_80 AS in_band
    FROM forecast_history h JOIN daily_bars b ON b.symbol = h.symbol AND b.date = h.forecast_date
    WHERE {IS_VALID_FORECAST}
)"""
