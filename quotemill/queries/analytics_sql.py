"""DuckDB reference SQL for the analytics queries."""

from quotemill.queries.common_sql import (
    CLASSIFIED_CTE,
    INDICATOR_COLUMNS,
    SESSIONS_CTE,
    build_indicators_cte,
    month_start,
    build_monthly_bars_cte,
)

_NUMBERED_CTE = """numbered AS MATERIALIZED (
    SELECT symbol, date, close, row_number() OVER series AS n,
        close - lag(close) OVER series AS change
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
)"""

DAILY_INDICATORS = f"""
WITH {build_indicators_cte("daily_bars")}
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM indicators
"""

MONTHLY_BARS = f"WITH {build_monthly_bars_cte('daily_bars')} SELECT * FROM months"

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {_NUMBERED_CTE},
smoothed AS (
    SELECT symbol, max(n) AS n, avg(greatest(change, 0)) AS avg_gain,
        avg(greatest(-change, 0)) AS avg_loss
    FROM numbered
    WHERE n BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT b.symbol, b.n, (13 * avg_gain + greatest(change, 0)) / 14,
        (13 * avg_loss + greatest(-change, 0)) / 14
    FROM smoothed s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT symbol, date, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14
FROM numbered LEFT JOIN smoothed USING (symbol, n)
"""

MACD_LINES = f"""
WITH RECURSIVE {_NUMBERED_CTE},
lines AS (
    SELECT symbol, date, n, close AS ema_12, close AS ema_26, CAST(0 AS DOUBLE) AS macd_signal
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.date, b.n, ema_12 + (close - ema_12) * 2 / 13 AS fast,
        ema_26 + (close - ema_26) * 2 / 27 AS slow,
        macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM lines l JOIN numbered b ON b.symbol = l.symbol AND b.n = l.n + 1
)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
    macd - macd_signal AS macd_histogram
FROM lines
"""

MOMENTUM = """
SELECT symbol, date, close, close - lag(close, 10) OVER series AS momentum_10,
    (close / nullif(lag(close, 10) OVER series, 0) - 1) * 100 AS momentum_10_pct
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY date)
"""

ROLLING_VWAP = """
SELECT symbol, date, (high + low + close) / 3 AS typical_price,
    CAST(sum(volume) OVER last_20 AS BIGINT) AS volume_20,
    sum(typical_price * volume) OVER last_20 / nullif(volume_20, 0) AS vwap_20
FROM daily_bars
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
"""

TECHNICAL_FEATURES = f"""
SELECT symbol, date, rsi_14, macd, macd_signal, momentum_10_pct, vwap_20,
    CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
    CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
FROM ({RELATIVE_STRENGTH})
JOIN ({MACD_LINES}) USING (symbol, date)
JOIN ({MOMENTUM}) USING (symbol, date)
JOIN ({ROLLING_VWAP}) USING (symbol, date)
"""

CROSSOVERS = f"""
WITH {build_indicators_cte("daily_bars")},
sides AS (
    SELECT symbol, date, CASE
            WHEN sma_20 - sma_50 > 1e-9 * abs(sma_50) THEN 'up'
            WHEN sma_50 - sma_20 > 1e-9 * abs(sma_50) THEN 'down'
        END AS direction, close, sma_20, sma_50
    FROM indicators
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) >= 50
)
SELECT *
FROM sides
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
"""

TOP_MOVERS = f"""
WITH {build_monthly_bars_cte("daily_bars")},
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY month_start ORDER BY round(month_return_pct, 8) DESC, symbol
        ) AS best,
        row_number() OVER (
            PARTITION BY month_start ORDER BY round(month_return_pct, 8), symbol
        ) AS worst
    FROM months
    WHERE month_open <> 0
)
SELECT month_start, side, CAST(place AS INTEGER) AS position, symbol, month_return_pct, month_volume
FROM ranked UNPIVOT (place FOR side IN (best, worst))
WHERE place <= 10
"""

INTRADAY_ROLLUP = f"""
WITH {CLASSIFIED_CTE},
kept AS (
    SELECT *
    FROM classified
    WHERE source_interval IN ('1m', '1h') AND quality_issue IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, source_interval, bar_ts
        ORDER BY ingestion_ts DESC, ingestion_run_id DESC, open DESC, high DESC, low DESC,
            close DESC, volume DESC
    ) = 1
)
SELECT symbol, source_interval, date, arg_min(open, bar_ts) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, bar_ts) AS close, CAST(sum(volume) AS BIGINT) AS volume,
    count(*) AS bar_count
FROM kept
GROUP BY symbol, source_interval, date
"""

MONTHLY_RETURNS = f"""
WITH {build_indicators_cte("daily_bars")}
SELECT {month_start("date")} AS month_start, list_sort(list(daily_return_pct)) AS returns
FROM returns
WHERE daily_return_pct IS NOT NULL
GROUP BY ALL
"""

RECENT_INDICATORS = f"""
WITH {build_indicators_cte("daily_bars")}
SELECT symbol, date, close, volume, {INDICATOR_COLUMNS}
FROM indicators
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 50
"""

PRICE_RANGE = """
SELECT symbol, date, close, volume, adj_close
FROM daily_bars
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
ORDER BY symbol, date
"""

LATEST_CLEAN_BARS = "SELECT * FROM daily_bars ORDER BY date DESC, symbol DESC LIMIT 20"

EQUAL_WEIGHT_PORTFOLIO = f"""
WITH {SESSIONS_CTE},
prices AS (
    SELECT symbol, date,
        adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change
    FROM daily_bars JOIN sessions USING (date)
    WHERE adj_close > 0
),
held AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS bought, max(date) AS sold FROM prices GROUP BY symbol)
    JOIN sessions ON date > bought AND date <= sold
),
days AS (
    SELECT date, count(*) AS holdings, count(*) - count(change) AS unpriced_holdings,
        100 * avg(coalesce(change, 0)) AS return_pct,
        100 * product(1 + avg(coalesce(change, 0))) OVER (ORDER BY date) AS portfolio_value
    FROM held LEFT JOIN prices USING (symbol, date)
    GROUP BY date
)
SELECT *, (portfolio_value / greatest(100, max(portfolio_value) OVER (ORDER BY date)) - 1) * 100
    AS drawdown_pct
FROM days
"""
