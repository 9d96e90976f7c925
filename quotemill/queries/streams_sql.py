"""DuckDB batch SQL equivalents of the streaming queries' final results."""

from quotemill.queries.common_sql import (
    CLASSIFIED_CTE,
    CONFORMED_CTE,
    INDICATOR_COLUMNS,
    SCORED_CTE,
    DEDUPLICATED_CTE,
    build_indicators_cte,
    build_monthly_bars_cte,
    utc_date_expr,
)
from quotemill.queries.ingestion_sql import PARSED_FILES_CTE

FILE_AUDIT = f"""
WITH {PARSED_FILES_CTE}
SELECT file_id, source_symbol, count(*) AS row_count, count(*) - count(close) AS null_close_rows,
    min(date) AS first_date, max(date) AS last_date
FROM parsed
GROUP BY ALL
"""

CURRENT_BARS = f"WITH {DEDUPLICATED_CTE} SELECT * FROM winners"

DISTINCT_READINGS = f"""
WITH {CONFORMED_CTE}
SELECT DISTINCT symbol AS source_symbol, source_interval, bar_ts AS date, open, high, low, close,
    adj_close, volume
FROM conformed
WHERE symbol IS NOT NULL AND source_interval IS NOT NULL AND bar_ts IS NOT NULL
"""

QUALITY_COUNTS = f"""
WITH {CLASSIFIED_CTE}
SELECT timezone('UTC', CAST({utc_date_expr("ingestion_ts")} AS TIMESTAMP)) AS window_start,
    coalesce(quality_issue, 'valid') AS quality_issue, count(*) AS row_count
FROM classified
WHERE source_interval = '1d' AND ingestion_ts IS NOT NULL
GROUP BY ALL
"""

CURRENT_MONTHLY_BARS = (
    f"WITH {DEDUPLICATED_CTE}, {build_monthly_bars_cte('winners')} SELECT * FROM months"
)

LATEST_INDICATORS = f"""
WITH {build_indicators_cte("daily_bars")}
SELECT symbol, date, close, {INDICATOR_COLUMNS}
FROM indicators
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

PRICE_ALERTS = """
SELECT symbol, date, lag(date) OVER series AS previous_date, close,
    lag(close) OVER series AS previous_close,
    (close / nullif(previous_close, 0) - 1) * 100 AS daily_return_pct
FROM daily_bars
WINDOW series AS (PARTITION BY symbol ORDER BY date)
QUALIFY abs(daily_return_pct) - 10 > 1e-9
"""

FORECAST_SCORES = f"""
WITH {SCORED_CTE}
SELECT symbol, forecast_date, horizon_day, model_name, pred_close, actual_close, error, in_band
FROM scored
"""
