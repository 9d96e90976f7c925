"""DuckDB reference SQL for the serving queries."""

from quotemill.queries.common_sql import CLOCK, PATHS_CTE, SCORED_CTE, utc_date_expr

HISTORY_AFTER_PUBLISH = f"""
WITH {PATHS_CTE},
accepted AS (
    SELECT * EXCLUDE (run_id), {CLOCK} AS forecast_ts, 'interactive' AS run_id
    FROM forecast_batch SEMI JOIN published USING (symbol)
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM forecast_history ANTI JOIN accepted USING (symbol, forecast_date, horizon_day)
"""

LATEST_AFTER_PUBLISH = f"""
WITH {PATHS_CTE}
SELECT * EXCLUDE (run_id) FROM forecast_latest ANTI JOIN published USING (symbol)
UNION ALL
SELECT symbol, forecast_date, pred_close, pred_low_80, pred_high_80, model_name, cv_mae, {CLOCK}
FROM forecast_batch SEMI JOIN published USING (symbol)
QUALIFY horizon_day = min(horizon_day) OVER (PARTITION BY symbol)
"""

METRICS_AFTER_PUBLISH = f"""
WITH {PATHS_CTE}
SELECT * FROM serving_metrics ANTI JOIN published USING (symbol)
UNION ALL
SELECT symbol, selected_model, best_cv_mae, published.pred_std, train_rows, 'interactive', {CLOCK}
FROM published JOIN batch_metrics USING (symbol)
"""

STATUS_AFTER_PUBLISH = f"""
WITH {PATHS_CTE}
SELECT * FROM serving_status ANTI JOIN published USING (symbol)
UNION ALL
SELECT symbol, 'OK', 'interactive', forecast_rows,
    (SELECT count(*) FROM batch_metrics WHERE symbol = p.symbol), {CLOCK}
FROM published p
"""

RUN_LOG_ENTRIES = f"""
WITH {PATHS_CTE}
SELECT run_id, symbol, entries.*
FROM batch_metrics LEFT JOIN paths USING (symbol), LATERAL (VALUES
    ('param', 'forecast_horizon', CAST(forecast_horizon AS DOUBLE), NULL),
    ('param', 'min_std_threshold', 0.0001, NULL),
    ('param', 'train_rows', train_rows, NULL),
    ('param', 'feature_count', 19, NULL),
    ('metric', 'best_cv_mae', best_cv_mae, NULL),
    ('metric', 'cv_mae_' || selected_model, best_cv_mae, NULL),
    ('metric', 'pred_std', paths.pred_std, NULL),
    ('metric', 'forecast_rows', coalesce(forecast_rows, 0), NULL),
    ('tag', 'selected_model', NULL, selected_model)
) entries (kind, name, number_value, text_value)
"""

LATEST_FORECASTS = "SELECT * EXCLUDE (run_id) FROM forecast_latest"

FORECAST_METRICS = "SELECT * EXCLUDE (run_id, loaded_ts) FROM serving_metrics"

FORECAST_HISTORY = (
    "SELECT * EXCLUDE (run_id) FROM forecast_history ORDER BY forecast_date"
)

FORECAST_PATHS = """
SELECT symbol, horizon_day, forecast_date, pred_close AS predicted_close,
    pred_low_80 AS confidence_lower, pred_high_80 AS confidence_upper
FROM forecast_batch
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY horizon_day) <= 30
ORDER BY symbol, forecast_date, horizon_day
"""

ACCURACY_BY_HORIZON = f"""
WITH {SCORED_CTE}
SELECT model_name, horizon_day, count(*) AS scored_rows, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, 100 * avg(abs(error / nullif(actual_close, 0))) AS mape_pct,
    100 * avg(CAST(in_band AS INTEGER)) AS coverage_pct
FROM scored
GROUP BY ALL
"""

SKILL_BY_SYMBOL = f"""
WITH {SCORED_CTE}
SELECT s.symbol, count(*) AS scored_rows, avg(abs(error)) AS model_mae,
    avg(abs(actual_close - b.close)) AS naive_mae, avg(cv_mae) AS mean_cv_mae,
    model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM scored s ASOF JOIN daily_bars b ON b.symbol = s.symbol AND {utc_date_expr("forecast_ts")} > b.date
GROUP BY s.symbol
"""

RELATIVE_ERRORS = f"""
WITH {SCORED_CTE}
SELECT horizon_day, list_sort(list(error / pred_close)) AS errors FROM scored GROUP BY horizon_day
"""

REVISIONS = """
SELECT symbol, forecast_date, horizon_day, forecast_ts, pred_close,
    lag(horizon_day) OVER publishes AS previous_horizon_day,
    lag(pred_close) OVER publishes AS previous_pred_close,
    (pred_close / previous_pred_close - 1) * 100 AS revision_pct,
    model_name <> lag(model_name) OVER publishes AS model_changed
FROM forecast_history
WHERE isfinite(pred_close) AND pred_close > 0
WINDOW publishes AS (PARTITION BY symbol, forecast_date ORDER BY forecast_ts, horizon_day DESC)
QUALIFY previous_horizon_day IS NOT NULL
"""

SERVING_STATUS = "SELECT * FROM serving_status"

EARLIEST_FORECASTS = """
SELECT * EXCLUDE (run_id) FROM forecast_history ORDER BY forecast_date, symbol, horizon_day LIMIT 30
"""
