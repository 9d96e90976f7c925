"""DuckDB reference SQL for the forecasting queries that do not train a model."""

from quotemill.queries.common_sql import SESSIONS_CTE

_FEATURE_COLUMNS = """lag_close_1, lag_close_2, lag_close_3, lag_close_5, lag_close_10, lag_close_20,
    ret_1, ret_5, roll_mean_5, roll_std_5, roll_mean_10, roll_std_10, roll_mean_20, roll_std_20,
    roll_mean_50, roll_std_50, dow, month, log_volume"""

_ROLLING_FEATURE_EXPRS = ",\n        ".join(
    f"CASE WHEN n > {window_size} THEN {agg_func}(earlier[-{window_size}:]) END AS roll_{stat}_{window_size}"
    for window_size in (5, 10, 20, 50)
    for stat, agg_func in (("mean", "list_avg"), ("std", "list_stddev_samp"))
)

_FEATURES_CTE = f"""series AS (
    SELECT symbol, date, close, volume, coalesce(adj_close, close) AS p,
        row_number() OVER ordered AS n, lead(close) OVER ordered AS target,
        list(p) OVER (ordered ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS earlier
    FROM daily_bars
    WINDOW ordered AS (PARTITION BY symbol ORDER BY date)
),
features AS (
    SELECT *, earlier[-1] AS lag_close_1, earlier[-2] AS lag_close_2, earlier[-3] AS lag_close_3,
        earlier[-5] AS lag_close_5, earlier[-10] AS lag_close_10, earlier[-20] AS lag_close_20,
        p / nullif(earlier[-1], 0) - 1 AS ret_1, p / nullif(earlier[-5], 0) - 1 AS ret_5,
        {_ROLLING_FEATURE_EXPRS},
        CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month,
        ln(1 + volume) AS log_volume
    FROM series
),
eligible AS (
    SELECT symbol, count(*) AS bars, (count(*) - 51) // 6 AS block
    FROM daily_bars
    GROUP BY symbol
    HAVING count(*) >= 301 AND min(close) > 0 AND count(*) FILTER (adj_close = 0) = 0
),
training AS (
    SELECT *, CASE WHEN n >= bars - 5 * block
        THEN CAST((n - (bars - 5 * block)) // block AS INTEGER) END AS fold
    FROM features JOIN eligible USING (symbol)
    WHERE n BETWEEN 51 AND bars - 1
)"""

_BASELINE_SCORES_CTE = f"""{_FEATURES_CTE},
residuals AS (
    SELECT symbol, target, unnest([1, 2, 3]) AS place,
        unnest(['lag_close_1', 'roll_mean_5', 'blend']) AS model_name,
        target - unnest([lag_close_1, roll_mean_5, 0.5 * lag_close_1 + 0.5 * roll_mean_20])
            AS residual
    FROM training
    WHERE fold IS NOT NULL
),
scores AS (
    SELECT symbol, place, model_name, count(*) AS validation_rows, avg(abs(residual)) AS cv_mae,
        sqrt(avg(residual * residual)) AS rmse, 100 * avg(abs(residual) / target) AS mape_pct,
        quantile_cont(residual, 0.1) AS q_low, quantile_cont(residual, 0.9) AS q_high
    FROM residuals
    GROUP BY ALL
)"""

_FORECAST_STEPS_CTE = """steps AS (
    SELECT symbol, n AS origin, CAST(0 AS BIGINT) AS horizon_day, earlier[-20:] AS earlier, p
    FROM origins
    UNION ALL
    SELECT symbol, origin, horizon_day + 1, list_append(earlier[2:], p),
        greatest(0.5 * earlier[-1] + 0.5 * list_avg(earlier), 0.01)
    FROM steps
    WHERE horizon_day < 30
)"""

MODEL_FEATURES = f"WITH {_FEATURES_CTE} SELECT symbol, date, target, {_FEATURE_COLUMNS} FROM features"

TRAINING_MATRIX = f"""
WITH {_FEATURES_CTE}
SELECT symbol, date, [{_FEATURE_COLUMNS}] AS features, target, fold FROM training
"""

FOLD_BOUNDS = f"""
WITH {_FEATURES_CTE},
folds AS (
    SELECT symbol, fold, count(*) AS validation_rows, min(date) AS validation_start,
        max(date) AS validation_end
    FROM training
    WHERE fold IS NOT NULL
    GROUP BY ALL
)
SELECT f.symbol, f.fold, count(*) AS train_rows, validation_rows, min(date) AS train_start,
    max(date) AS train_end, validation_start, validation_end
FROM folds f JOIN training t ON t.symbol = f.symbol AND t.date < f.validation_start
GROUP BY ALL
"""

FUTURE_SESSIONS = f"WITH {SESSIONS_CTE} SELECT * FROM future_sessions"

EXTENDED_SERIES = """
SELECT symbol, date, CAST(0 AS BIGINT) AS horizon_day, false AS is_forecast, close,
    coalesce(adj_close, close) AS adj_close, volume
FROM daily_bars
UNION ALL
SELECT symbol, forecast_date, horizon_day, true, greatest(pred_close, 0.01),
    greatest(pred_close, 0.01), volume
FROM forecast_batch JOIN (
    SELECT symbol, max(date) AS last_date, arg_max(volume, date) AS volume
    FROM daily_bars
    GROUP BY symbol
) USING (symbol)
WHERE forecast_date > last_date AND isfinite(pred_close)
"""

BASELINE_ERRORS = f"""
WITH {_BASELINE_SCORES_CTE}
SELECT symbol, model_name, validation_rows, cv_mae, rmse, mape_pct FROM scores
"""

BASELINE_BANDS = f"""
WITH {_BASELINE_SCORES_CTE},
tied AS (SELECT * FROM scores QUALIFY cv_mae <= min(cv_mae) OVER (PARTITION BY symbol) + 1e-9)
SELECT symbol, model_name AS selected_model, cv_mae, validation_rows AS residual_count, q_low,
    q_high
FROM tied
QUALIFY place = min(place) OVER (PARTITION BY symbol)
"""

BASELINE_FORECAST = f"""
WITH RECURSIVE {_BASELINE_SCORES_CTE}, {SESSIONS_CTE},
origins AS (SELECT * FROM series JOIN eligible USING (symbol) WHERE n = bars),
{_FORECAST_STEPS_CTE}
SELECT symbol, horizon_day, forecast_date, p AS pred_close, p + q_low AS pred_low_80,
    p + q_high AS pred_high_80, cv_mae
FROM steps JOIN future_sessions USING (symbol, horizon_day) JOIN scores USING (symbol)
WHERE model_name = 'blend'
"""

WALK_FORWARD_ERRORS = f"""
WITH RECURSIVE {_FEATURES_CTE},
origins AS (
    SELECT *
    FROM series JOIN eligible USING (symbol)
    WHERE n > 50
    QUALIFY date = max(date) OVER (PARTITION BY symbol, date_trunc('month', date))
),
{_FORECAST_STEPS_CTE}
SELECT s.symbol, horizon_day, count(*) AS origin_count, avg(abs(b.close - s.p)) AS mae,
    sqrt(avg((b.close - s.p) ** 2)) AS rmse
FROM steps s JOIN series b ON b.symbol = s.symbol AND b.n = s.origin + s.horizon_day
WHERE horizon_day > 0
GROUP BY ALL
"""
