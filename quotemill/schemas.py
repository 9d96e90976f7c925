"""Schema definitions for every table that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

DAILY_INTERVAL = "1d"
BAR_KEY = ("symbol", "date")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SOURCE_VALUES = _build_schema(
    date=TIMESTAMP,
    adj_close=DOUBLE,
    close=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    open=DOUBLE,
    volume=LONG,
)
SOURCE_BARS = _build_schema(
    _build_schema(symbol=STRING, source_interval=STRING), _SOURCE_VALUES
)
HOLIDAYS = _build_schema(date=DATE, reason=STRING)
LANDED_FILES = _build_schema(
    file_id=LONG,
    symbol=STRING,
    source_interval=STRING,
    file_format=STRING,
    landed_ts=TIMESTAMP,
    file_text=STRING,
)

RAW_BARS = _build_schema(
    _SOURCE_VALUES,
    source_symbol=STRING,
    source_system=STRING,
    source_interval=STRING,
    ingestion_run_id=STRING,
    ingestion_ts=TIMESTAMP,
    ingestion_date=DATE,
)
RAW_LOG = _build_schema(RAW_BARS, file_id=LONG)
REFUSED_DOWNLOADS = _build_schema(
    file_id=LONG,
    file_name=STRING,
    reason=STRING,
    line=STRING,
    ingestion_run_id=STRING,
)
LOADED_FILES = _build_schema(file_name=STRING, ingestion_run_id=STRING)
LOAD_MARKS = _build_schema(
    symbol=STRING, source_interval=STRING, last_date=DATE, last_append=LONG
)
FINISHED_STAGES = _build_schema(run_id=STRING, clock=TIMESTAMP, stage=STRING)

DAILY_BARS = _build_schema(
    symbol=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    adj_close=DOUBLE,
    volume=LONG,
    source_system=STRING,
    source_interval=STRING,
    ingestion_ts=TIMESTAMP,
    ingestion_date=DATE,
    ingestion_run_id=STRING,
)
REJECTED_BARS = _build_schema(DAILY_BARS, quality_issue=STRING, is_valid=BOOLEAN)
CLEANED_APPENDS = _build_schema(scope=STRING, last_append=LONG)
REPLAYED_WEEKS = _build_schema(
    week_start=DATE,
    batch_rows=LONG,
    inserted_keys=LONG,
    updated_keys=LONG,
    table_rows=LONG,
    replay_id=STRING,
)

_INDICATORS = _build_schema(
    daily_return_pct=DOUBLE,
    sma_20=DOUBLE,
    sma_50=DOUBLE,
    avg_volume_20=DOUBLE,
    volatility_20d_pct=DOUBLE,
)
INDICATOR_COLUMNS = tuple(_INDICATORS.names)
DAILY_INDICATORS = _build_schema(DAILY_BARS, _INDICATORS, year=INT, month=INT)
MONTHLY_BARS = _build_schema(
    symbol=STRING,
    month_start=TIMESTAMP,
    month_open=DOUBLE,
    month_high=DOUBLE,
    month_low=DOUBLE,
    month_close=DOUBLE,
    month_volume=LONG,
    month_return_pct=DOUBLE,
)
TECHNICAL_FEATURES = _build_schema(
    symbol=STRING,
    date=DATE,
    rsi_14=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    momentum_10_pct=DOUBLE,
    vwap_20=DOUBLE,
    dow=INT,
    month=INT,
    quarter=INT,
    year=INT,
)

FOLD_PREDICTIONS = _build_schema(
    symbol=STRING,
    model_name=STRING,
    train_rows=LONG,
    date=DATE,
    fold=INT,
    target=DOUBLE,
    prediction=DOUBLE,
)
PREDICTED_PATHS = _build_schema(
    symbol=STRING,
    horizon_day=LONG,
    forecast_date=DATE,
    pred_close=DOUBLE,
    overflowed=BOOLEAN,
)
MODEL_ERRORS = _build_schema(symbol=STRING, error=DOUBLE)
MODEL_SCORES = _build_schema(
    symbol=STRING,
    model_name=STRING,
    train_rows=LONG,
    validation_rows=LONG,
    cv_mae=DOUBLE,
    rmse=DOUBLE,
    mape_pct=DOUBLE,
    q_low=DOUBLE,
    q_high=DOUBLE,
    selected=BOOLEAN,
)
_TREE_NODE = _build_schema(
    feature=INT, threshold=DOUBLE, left_child=INT, right_child=INT, value=DOUBLE
)
MODEL_PARAMETERS = _build_schema(
    intercept=DOUBLE,
    coefficients=ArrayType(DOUBLE),
    tree_weight=DOUBLE,
    trees=ArrayType(ArrayType(_TREE_NODE)),
)
FITTED_MODELS = _build_schema(
    _build_schema(symbol=STRING, model_name=STRING, train_rows=LONG, train_mae=DOUBLE),
    MODEL_PARAMETERS,
)
_MODEL_METADATA = _build_schema(
    symbol=STRING,
    model_name=STRING,
    trained_through=DATE,
    train_rows=LONG,
    cv_mae=DOUBLE,
    q_low=DOUBLE,
    q_high=DOUBLE,
)
STORED_MODELS = _build_schema(_MODEL_METADATA, MODEL_PARAMETERS, run_id=STRING)
_PATH_STEP = _build_schema(
    symbol=STRING,
    forecast_date=DATE,
    horizon_day=LONG,
    pred_close=DOUBLE,
    pred_low_80=DOUBLE,
    pred_high_80=DOUBLE,
    model_name=STRING,
    cv_mae=DOUBLE,
)
FORECAST_BATCH = _build_schema(_PATH_STEP, run_id=STRING)
BATCH_METRICS = _build_schema(
    symbol=STRING,
    selected_model=STRING,
    best_cv_mae=DOUBLE,
    pred_std=DOUBLE,
    train_rows=LONG,
    run_id=STRING,
)
SKIPPED_SYMBOLS = _build_schema(
    symbol=STRING, reason=STRING, run_id=STRING, reported_ts=TIMESTAMP
)
RUN_LOG = _build_schema(
    run_id=STRING,
    symbol=STRING,
    kind=STRING,
    name=STRING,
    number_value=DOUBLE,
    text_value=STRING,
    logged_ts=TIMESTAMP,
    logged_by=STRING,
)

FORECAST_HISTORY = _build_schema(_PATH_STEP, forecast_ts=TIMESTAMP, run_id=STRING)
FORECAST_LATEST = _build_schema(
    symbol=STRING,
    next_trading_day=DATE,
    predicted_close=DOUBLE,
    predicted_low_80=DOUBLE,
    predicted_high_80=DOUBLE,
    model_name=STRING,
    cv_mae=DOUBLE,
    exposed_ts=TIMESTAMP,
    run_id=STRING,
)
SERVING_METRICS = _build_schema(BATCH_METRICS, loaded_ts=TIMESTAMP)
SERVING_STATUS = _build_schema(
    symbol=STRING,
    status=STRING,
    run_id=STRING,
    history_rows=LONG,
    metrics_rows=LONG,
    updated_ts=TIMESTAMP,
)
QUALITY_REPORT = _build_schema(
    symbol=STRING,
    run_id=STRING,
    latest_rows=LONG,
    history_rows=LONG,
    metrics_rows=LONG,
    status_rows=LONG,
    quality_status=STRING,
    failed_check=STRING,
    report_ts=TIMESTAMP,
)

DISTINCT_READINGS = _build_schema(
    _build_schema(source_symbol=STRING, source_interval=STRING), _SOURCE_VALUES
)
FORECAST_SCORES = _build_schema(
    symbol=STRING,
    forecast_date=DATE,
    horizon_day=LONG,
    model_name=STRING,
    pred_close=DOUBLE,
    actual_close=DOUBLE,
    error=DOUBLE,
    in_band=BOOLEAN,
    ingestion_ts=TIMESTAMP,
)
QUALITY_COUNTS = _build_schema(
    window_start=TIMESTAMP, quality_issue=STRING, row_count=LONG
)
LATEST_INDICATORS = _build_schema(
    _build_schema(symbol=STRING, date=DATE, close=DOUBLE),
    _INDICATORS,
    recent_bars=ArrayType(
        _build_schema(date=DATE, ingestion_ts=TIMESTAMP, close=DOUBLE, volume=LONG)
    ),
)
_DATED_CLOSE = _build_schema(date=DATE, ingestion_ts=TIMESTAMP, close=DOUBLE)
YEARLY_CLOSES = _build_schema(
    symbol=STRING,
    year=INT,
    closes=ArrayType(_DATED_CLOSE),
    outer_closes=ArrayType(_DATED_CLOSE),
)
PRICE_ALERTS = _build_schema(
    symbol=STRING,
    date=DATE,
    previous_date=DATE,
    close=DOUBLE,
    previous_close=DOUBLE,
    daily_return_pct=DOUBLE,
    withdrawn=BOOLEAN,
)
