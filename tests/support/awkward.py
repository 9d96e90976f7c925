"""A small edge-case snapshot with many ties, nulls and duplicates.

All data is synthetic, including the deliberately malformed file contents.
"""

import math
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from quotemill.queries import snapshot
from quotemill.schemas import PRICE_COLUMNS
from tests.support.builders import (
    make_arrow_table,
    parse_utc,
    bar_rows,
    forecast_rows,
    metrics_row,
    model_row,
    random_walk,
    raw_row,
    source_row,
)

SYMBOLS = ["AAA", "aaa", "AAA ", "ＡＡＡ", "O'K/W,1%+*", "^IDX.X", ""]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]
BAR_TIMES = [
    parse_utc(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "1998-12-31 23:59:59",
        "1999-01-01",
        "2025-12-01",
        "2025-12-29",
        "2025-12-31 23:30",
        "2026-01-02",
        "2026-01-02 14:30",
        "2026-01-02 14:31",
        "2026-01-05",
    )
]
INGESTION_TIMES = [
    parse_utc(text)
    for text in (
        "2025-12-31 23:59:59",
        "2026-01-25 23:59:59.999999",
        "2026-01-26",
        "2026-01-28 03:00",
        "2026-01-28 12:00",
        "2026-01-28 12:00:00.000001",
        "2026-01-29 01:00",
    )
]
CSV_TEXTS = [
    "Date,Open,High,Low,Close,Adj Close,Volume\n2026-01-02,1,2,0.5,1.5,1.4,10\n" * 2,
    "\n \r\n VOLUME ,Close|X|Y,Date|X,Other\r\n+7,7.,2026-01-02 09:30:00,x,y\r\n\r\n-0,1e3\r\n",
    "date,close,volume\n2026-02-30,NaN,1.0\n2026-1-2,1f,1e3\n2026-01-02T00:00:00,0x10,--\n,,\n",
    "date,close,volume\n2026-01-02 24:00:00,1e999,9223372036854775808\n 2024-02-29 , .5 , 007 ",
    'date,close,volume\n"2026-01-02",Infinity,-9223372036854775808\n2026-03-08 02:30:00,-1.E-2',
    "Date,Close,close \n2026-01-02,1,2\n",
    "Date,Adj Close,adj_close|X\n2026-01-02,1,2\n",
    "Date,Extra,extra,Close\n2026-01-02,1,2,3\n",
    "Date,Adj  Close\n2026-01-02,1\n",
    "Date,Close\n",
    "service unavailable",
    "",
    None,
]
JSON_TEXTS = [
    '{"Date":"2026-01-02","Close":1.5,"Volume":10}\r\n\r\n' * 2,
    '{" ADJ CLOSE ":" 7. ","Volume|X":"+3","date":" 2026-01-02 09:30:00 ","Other":[1]}\n {} ',
    '{"date":20260102,"close":true,"open":{"a":1},"low":null,"high":"NaN","volume":1.0}',
    '{"close":1e3,"volume":1e3}\n{"close":-2,"volume":9223372036854775808}',
    '{"Close":1,"close":2}\n{"close":1,"close":1}\n{"x":1,"X|y":2}\n{"close":3}',
    '{"close":1\n{"close":1} x\n{"close":1}{"close":2}\n{"close":1},{"close":2}\n{"close":1}]',
    '[{"close":1}]\nnull\n3\n"text"\n{\'close\':1}\n{close:1}\nservice unavailable',
    None,
]


def write_edge_case_tables(output_dir: str) -> None:
    """Write every snapshot table to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    tables = {
        "raw_bars": _make_raw_rows(rng, 900, SYMBOLS[:-2] + [""]),
        "source_bars": [
            *(source_row(day, "^IDX.X") for day in ("1998-12-31", "1999-01-01")),
            *(
                row | {"symbol": row["source_symbol"]}
                for row in _make_raw_rows(rng, 300, SYMBOLS)
            ),
        ],
        "landed_files": _make_landed_files(),
        "daily_bars": _make_daily_bars(rng),
        "holidays": [
            {"date": date.fromisoformat(day)}
            for day in (
                "2025-12-25",
                "2025-12-25",
                "2025-12-27",
                "2026-01-01",
                "2026-01-19",
            )
        ],
        **_make_forecast_tables(rng),
        "stored_models": _make_stored_models(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(snapshot.TABLE_SCHEMAS[name], rows),
            snapshot.get_table_path(output_dir, name),
        )


def _make_raw_rows(rng: random.Random, count: int, symbols: list[str]) -> list[dict]:
    rows = []
    for _ in range(count):
        row = raw_row(
            source_symbol=rng.choices(
                symbols, [2**-rank for rank in range(len(symbols))]
            )[0],
            source_interval=rng.choice(["1d"] * 6 + ["1h", "1m", "1wk", "1D"]),
            source_system=rng.choice(["market_feed", "backup_feed"]),
            date=rng.choice(BAR_TIMES),
            close=rng.choice([11.0, 11.0, 11.5]),
            ingestion_ts=rng.choice(INGESTION_TIMES),
            ingestion_run_id=rng.choice(["a", "b", "B"]),
        )
        for name in row:
            if rng.random() < 0.07:
                row[name] = (
                    rng.choice(INVALID_NUMBERS) if name in PRICE_COLUMNS else None
                )
        if rng.random() < 0.1:
            row["volume"] = rng.choice([0, -1, 2**40])
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _make_landed_files() -> list[dict]:
    files = [("csv", text) for text in CSV_TEXTS] + [
        ("json", text) for text in JSON_TEXTS
    ]
    files += [files[0], ("xml", "<bars/>")]
    return [
        {
            "file_id": index - 1,
            "symbol": SYMBOLS[(index + 3) % len(SYMBOLS)],
            "source_interval": ["1d", "1 h"][index % 2],
            "file_format": file_format,
            "landed_ts": INGESTION_TIMES[index % 3],
            "file_text": text,
        }
        for index, (file_format, text) in enumerate(files)
    ]


def _make_daily_bars(rng: random.Random) -> list[dict]:
    start = date(2024, 10, 1)
    stock_split_bars = bar_rows(random_walk(340, seed=1), "SPLIT", start)
    for bar in stock_split_bars[:200]:
        bar.update({name: bar[name] * 10 for name in ("open", "high", "low", "close")})
    zero_adj_close_bars = bar_rows(random_walk(320, seed=2), "ZERO", start)
    zero_adj_close_bars[100]["adj_close"] = 0.0
    well_formed_bars = [
        *stock_split_bars,
        *zero_adj_close_bars,
        *bar_rows(random_walk(301, seed=3), "JUST", start),
        *bar_rows(random_walk(300, seed=4), "SHORT", start),
        *bar_rows([7.25] * 335, "FLAT", start),
        *bar_rows([0.001 + 0.001 * (step % 3) for step in range(305)], "PENNY", start),
        *bar_rows([5.0], "ONE", date(2026, 1, 2)),
        *(
            bar_rows([2.0**step], "RARE", date(2018 + 2 * step, 6, 1))[0]
            for step in range(4)
        ),
    ]
    dirty_bars = [
        bar_rows([0], symbol)[0]
        | {
            name: rng.choice([11.0, 11.0, 10.0, 12.5, 0.0, -2.0])
            for name in PRICE_COLUMNS
        }
        | {
            "high": 12.0,
            "low": 9.0,
            "date": date(2025, 9, 1) + timedelta(day_offset),
            "volume": 0 if 30 < day_offset < 75 else rng.choice([100] * 9 + [90_000]),
            "ingestion_ts": rng.choice([None, *INGESTION_TIMES]),
        }
        for symbol in SYMBOLS[:3]
        for day_offset in range(130)
        if rng.random() < 0.65
    ]
    for bar in well_formed_bars + dirty_bars:
        if bar["adj_close"] and rng.random() < 0.03:
            bar["adj_close"] = None
    return well_formed_bars + dirty_bars


def _make_stored_models() -> list[dict]:
    def make_split_node(feature: int, threshold: float, left: int, right: int) -> dict:
        return dict(
            feature=feature, threshold=threshold, left_child=left, right_child=right
        )

    weekday_tree = [
        make_split_node(16, 2.0, 4, 1),
        make_split_node(6, 0.0, 3, 2),
        *({"value": v} for v in (80, 90, 99)),
    ]
    return [
        model_row("SPLIT", {0: 0.6, 8: 0.4, 9: 0.1}, intercept=0.5),
        model_row("JUST", tree_weight=0.5, trees=[weekday_tree, [{"value": 100.0}]]),
        model_row("SHORT", {0: 1e40}),
        model_row("FLAT", {0: 1.0}, trained_through=date(2030, 1, 1)),
        model_row("PENNY", intercept=-3.0, trained_through=date(2020, 1, 1), q_low=0.5),
        *(model_row(symbol) for symbol in ("ZERO", "ONE", "AAA", "GONE")),
    ]


def _make_forecast_tables(rng: random.Random) -> dict[str, list[dict]]:
    symbols = [
        *SYMBOLS,
        "SPLIT",
        "FLAT",
        "ONE",
        "RARE",
        *(f"S{index}" for index in range(14)),
    ]
    publish_times = [
        parse_utc("2025-09-01 03:00"),
        parse_utc("2025-12-01 03:00"),
        parse_utc("2025-12-03 23:00"),
    ]

    def make_forecast(
        symbol: str, start_date: date, invalid_fraction: float
    ) -> list[dict]:
        rows = forecast_rows(symbol, rng.choice([1, 10, 40]), start_date)
        is_flat = rng.random() < 0.2
        model = rng.choice(["elastic_net", "random_forest"])
        for row in rows:
            row.update(model_name=model, pred_low_80=rng.choice([-1.0, 11.0, 105.0]))
            if is_flat:
                row["pred_close"] = 7.25
            if rng.random() < invalid_fraction:
                name = rng.choice(["pred_close", "pred_low_80", "pred_high_80"])
                row[name] = rng.choice(INVALID_NUMBERS)
        return rows[rng.choice([0, 0, 2]) :] or rows

    def sample_symbols(fraction: float = 0.85) -> list[str]:
        return [symbol for symbol in symbols if rng.random() < fraction]

    history = [
        row | {"forecast_ts": rng.choice(publish_times)}
        for symbol in sample_symbols()
        for start_date in (date(2025, 12, 2), date(2025, 12, 4), date(2025, 12, 5))
        for row in make_forecast(symbol, start_date, rng.choice([0, 0, 0, 0.2]))
    ]
    latest_template = forecast_rows(steps=1)[0] | {"next_trading_day": date(2026, 1, 2)}
    status_template = {
        "status": "OK",
        "run_id": "7",
        "history_rows": 30,
        "metrics_rows": 1,
    }
    return {
        "forecast_batch": [
            row
            for symbol in sample_symbols()
            for row in make_forecast(symbol, date(2025, 12, 5), rng.choice([0, 0, 0.2]))
        ],
        "batch_metrics": [metrics_row(symbol) for symbol in sample_symbols(0.7)],
        "forecast_history": history,
        "forecast_latest": [
            latest_template
            | {
                "symbol": symbol,
                "exposed_ts": rng.choice(
                    [None, parse_utc("2027-01-01"), *publish_times]
                ),
            }
            for symbol in sample_symbols()
        ],
        "serving_metrics": [
            metrics_row(symbol) | {"loaded_ts": rng.choice(publish_times)}
            for symbol in sample_symbols()
        ],
        "serving_status": [
            status_template
            | {"symbol": symbol, "updated_ts": rng.choice(publish_times)}
            for symbol in sample_symbols()
        ],
    }
