"""DuckDB reference SQL for the data quality checks."""

from quotemill.queries.analytics_sql import INTRADAY_ROLLUP
from quotemill.queries.common_sql import (
    CLOCK,
    IS_VALID_FORECAST,
    PATHS_CTE,
    SESSIONS_CTE,
    DEDUPLICATED_CTE,
    utc_date_expr,
)

SERVING_AUDIT_RESULTS = f"""
WITH symbols AS (
    SELECT symbol FROM forecast_latest UNION SELECT symbol FROM forecast_history
    UNION SELECT symbol FROM serving_metrics UNION SELECT symbol FROM serving_status
),
counts AS (
    SELECT symbol,
        (SELECT count(*) FROM forecast_latest WHERE symbol = s.symbol) AS latest_rows,
        (SELECT count(*) FROM forecast_history WHERE symbol = s.symbol) AS history_rows,
        (SELECT count(*) FROM serving_metrics WHERE symbol = s.symbol) AS metrics_rows,
        (SELECT count(*) FROM serving_status WHERE symbol = s.symbol) AS status_rows
    FROM symbols s
),
verdicts AS (
    SELECT *, CASE
        WHEN latest_rows = 0 THEN 'latest_empty'
        WHEN history_rows = 0 THEN 'history_empty'
        WHEN metrics_rows = 0 THEN 'metrics_empty'
        WHEN status_rows = 0 THEN 'status_empty'
        WHEN symbol IN (SELECT symbol FROM forecast_latest WHERE exposed_ts IS NULL)
            THEN 'exposed_ts_null'
        WHEN symbol IN (SELECT symbol FROM forecast_history WHERE NOT {IS_VALID_FORECAST})
            THEN 'history_invalid'
    END AS failed_check
    FROM counts
)
SELECT symbol, 'interactive' AS run_id, latest_rows, history_rows, metrics_rows, status_rows,
    CASE WHEN failed_check IS NULL THEN 'PASS' ELSE 'FAIL' END AS quality_status, failed_check,
    {CLOCK} AS report_ts
FROM verdicts
"""

MISSING_SESSIONS = f"""
WITH {SESSIONS_CTE},
gaps AS (
    SELECT *, session_number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM missing
)
SELECT symbol, date, min(date) OVER same_gap AS gap_start, count(*) OVER same_gap AS gap_sessions
FROM gaps
WINDOW same_gap AS (PARTITION BY symbol, gap)
"""

VOLUME_ANOMALIES = """
SELECT symbol, date, volume, avg(volume) OVER previous AS mean_volume,
    stddev_samp(volume) OVER previous AS std_volume,
    (volume - mean_volume) / nullif(std_volume, 0) AS z_score
FROM daily_bars
WINDOW previous AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER previous = 20 AND abs(volume - mean_volume) > 3 * std_volume
"""

BAR_SCORECARD = f"""
WITH {SESSIONS_CTE}, anomalies AS ({VOLUME_ANOMALIES})
SELECT symbol, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
    (SELECT count(*) FROM missing WHERE symbol = b.symbol) AS missing_sessions,
    count(*) FILTER (session_number IS NULL) AS off_calendar_bars,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS non_positive_bars,
    count(*) FILTER (adj_close IS NULL) AS null_adj_close_bars,
    (SELECT count(*) FROM anomalies WHERE symbol = b.symbol) AS volume_anomalies
FROM daily_bars b LEFT JOIN sessions USING (date)
GROUP BY symbol
"""

STALE_ADJUSTMENTS = f"""
WITH evidence AS (
    SELECT b.symbol, b.date AS restated_date,
        s.adj_close / nullif(b.adj_close, 0) AS adjustment_ratio
    FROM source_bars s JOIN daily_bars b
        ON b.symbol = s.symbol AND b.date = {utc_date_expr("s.date")} AND b.close = s.close
    WHERE s.source_interval = '1d' AND isfinite(s.adj_close)
        AND adjustment_ratio > 0 AND abs(adjustment_ratio - 1) > 0.001
    QUALIFY row_number() OVER (
        PARTITION BY b.symbol ORDER BY b.date DESC, adjustment_ratio DESC
    ) = 1
)
SELECT *,
    (SELECT count(adj_close) FROM daily_bars WHERE symbol = e.symbol AND date <= e.restated_date)
        AS stale_bars
FROM evidence e
"""

INTRADAY_CONFLICTS = f"""
WITH {DEDUPLICATED_CTE}
SELECT symbol, date, i.source_interval, i.high, i.low, i.volume, bar_count, w.high AS daily_high,
    w.low AS daily_low, w.volume AS daily_volume, CASE
        WHEN w.close IS NULL THEN 'no_daily_bar'
        WHEN i.high > w.high THEN 'high_exceeded'
        WHEN i.low < w.low THEN 'low_exceeded'
        WHEN i.volume > w.volume THEN 'volume_exceeded'
    END AS conflict
FROM ({INTRADAY_ROLLUP}) i LEFT JOIN winners w USING (symbol, date)
"""

MODEL_INPUT_FINDINGS = """
WITH marked AS (
    SELECT *, lag(date, 50) OVER series IS NOT NULL AND lead(date) OVER series IS NOT NULL
        AND lag(coalesce(adj_close, close), 1) OVER series <> 0
        AND lag(coalesce(adj_close, close), 5) OVER series <> 0 AS trainable
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
),
counts AS (
    SELECT symbol, count(*) AS bar_count, count(*) FILTER (adj_close IS NULL) AS filled_adj_close,
        count(*) FILTER (adj_close = 0) AS zero_adj_close,
        count(*) FILTER (close <= 0) AS non_positive_close,
        count(*) FILTER (trainable) AS train_rows
    FROM marked
    GROUP BY symbol
)
SELECT *, CASE
        WHEN non_positive_close > 0 THEN 'close_not_positive'
        WHEN zero_adj_close > 0 THEN 'adj_close_zero'
        WHEN train_rows < 250 THEN 'short_history'
    END AS failed_check, failed_check IS NULL AS passed
FROM counts
"""

BATCH_FINDINGS = f"""
WITH {PATHS_CTE}
SELECT symbol, coalesce(p.forecast_rows, 0) AS forecast_rows, coalesce(p.bad_rows, 0) AS bad_rows,
    coalesce(p.bad_rows = 0, false) AS rows_ok, p.pred_std,
    coalesce(p.pred_std < 0.0001, false) AS is_flat, m.run_id IS NOT NULL AS has_metrics
FROM paths p FULL JOIN batch_metrics m USING (symbol)
"""

FORECAST_AGES = f"""
SELECT symbol, exposed_ts, (epoch_us({CLOCK}) - epoch_us(exposed_ts)) / 3.6e9 AS age_hours,
    (SELECT count(*) FROM daily_bars WHERE symbol = l.symbol AND date >= l.next_trading_day)
        AS bars_since,
    exposed_ts IS NOT NULL AS passed
FROM forecast_latest l
"""

LAYER_COVERAGE = """
WITH symbols AS (
    SELECT symbol FROM source_bars UNION SELECT source_symbol FROM raw_bars
    UNION SELECT symbol FROM daily_bars UNION SELECT symbol FROM forecast_batch
    UNION SELECT symbol FROM forecast_latest
),
counts AS (
    SELECT symbol,
        (SELECT count(*) FROM source_bars WHERE symbol = s.symbol) AS source_rows,
        (SELECT count(*) FROM raw_bars WHERE source_symbol = s.symbol) AS raw_rows,
        (SELECT count(*) FROM daily_bars WHERE symbol = s.symbol) AS clean_rows,
        (SELECT count(*) FROM forecast_batch WHERE symbol = s.symbol) AS forecast_rows,
        (SELECT count(*) FROM forecast_latest WHERE symbol = s.symbol) AS latest_rows
    FROM symbols s
    WHERE symbol IS NOT NULL
)
SELECT *, CASE 0
        WHEN source_rows THEN 'source'
        WHEN raw_rows THEN 'raw'
        WHEN clean_rows THEN 'clean'
        WHEN forecast_rows THEN 'forecast'
        WHEN latest_rows THEN 'latest'
    END AS first_empty_layer, first_empty_layer IS NULL AS passed
FROM counts
"""

INTERRUPTED_PUBLISHES = """
WITH expected AS (
    SELECT symbol, unnest(['forecast_latest', 'serving_metrics', 'serving_status']) AS table_name,
        max(forecast_ts) AS published_ts
    FROM forecast_history
    GROUP BY symbol
),
written AS (
    SELECT symbol, 'forecast_latest' AS table_name, exposed_ts AS written_ts FROM forecast_latest
    UNION ALL SELECT symbol, 'serving_metrics', loaded_ts FROM serving_metrics
    UNION ALL SELECT symbol, 'serving_status', updated_ts FROM serving_status
)
SELECT symbol, table_name, CASE
        WHEN written.symbol IS NULL THEN 'missing'
        WHEN written_ts IS NULL THEN 'undated'
        WHEN written_ts < published_ts THEN 'stale'
    END AS problem, published_ts, written_ts
FROM expected LEFT JOIN written USING (symbol, table_name)
WHERE problem IS NOT NULL
"""

PLAUSIBILITY_FINDINGS = """
WITH ratios AS (
    SELECT symbol, horizon_day,
        (SELECT arg_max(close, date) FROM daily_bars WHERE symbol = b.symbol) AS last_close,
        pred_close
    FROM forecast_batch b
),
totals AS (
    SELECT symbol, any_value(last_close) AS last_close, count(ratio) AS checked_rows,
        min(ratio) AS min_ratio, max(ratio) AS max_ratio,
        count(*) FILTER (ratio NOT BETWEEN 0.5 AND 2) AS implausible_rows,
        min(horizon_day) FILTER (ratio NOT BETWEEN 0.5 AND 2) AS first_implausible_horizon
    FROM (
        SELECT *, if(last_close > 0 AND isfinite(pred_close), pred_close / last_close, NULL) ratio
        FROM ratios
    )
    GROUP BY symbol
)
SELECT *, CASE
        WHEN last_close IS NULL OR last_close <= 0 THEN 'no_usable_close'
        WHEN checked_rows = 0 THEN 'no_prediction'
        WHEN implausible_rows > 0 THEN 'implausible'
    END AS failed_check, failed_check IS NULL AS passed
FROM totals
"""
