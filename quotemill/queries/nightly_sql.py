"""DuckDB reference SQL for the nightly pipeline's data stages."""

from quotemill.queries.analytics_sql import TECHNICAL_FEATURES
from quotemill.queries.common_sql import (
    INDICATOR_COLUMNS,
    MERGED_CTE,
    NEXT_LOAD_CTE,
    build_indicators_cte,
)

INDICATORS_AFTER_LOAD = f"""
WITH {NEXT_LOAD_CTE},
grown_log AS (SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM next_load)
SELECT * FROM (
    WITH raw_bars AS (SELECT * FROM grown_log), {MERGED_CTE}, {build_indicators_cte("merged")}
    SELECT symbol, date, close, volume, ingestion_ts, {INDICATOR_COLUMNS} FROM indicators
)
"""

FEATURES_AFTER_LOAD = f"""
WITH {NEXT_LOAD_CTE},
grown_log AS (SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM next_load),
merged_bars AS (WITH raw_bars AS (SELECT * FROM grown_log), {MERGED_CTE} SELECT * FROM merged)
SELECT * FROM (
    WITH daily_bars AS (SELECT * FROM merged_bars), {build_indicators_cte("daily_bars")}
    SELECT symbol, date, close, sma_20, sma_50, features.* EXCLUDE (symbol, date)
    FROM indicators JOIN ({TECHNICAL_FEATURES}) features USING (symbol, date)
)
"""
