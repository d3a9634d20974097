"""Generators for complete sets of input tables. All symbols, prices, files and headlines are synthetic."""

import math
import random
from datetime import timedelta
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import MINUTE, parse_utc, make_bar, with_bar_ids
from wickline.session import arrow_schema
from wickline.sources.tables import SCHEMAS

# Session open times in UTC. New York switches to daylight saving time over the weekend of 9 and 10 March.
SESSION_OPENS = [parse_utc(f"2024-03-{day:02} 14:30") for day in (4, 5, 7, 8)] + [
    parse_utc(f"2024-03-{day} 13:30") for day in (11, 12, 13)
]
BAD_PRICES = (None, math.nan, math.inf, 0.0, -1.0)


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_random_bar(
    rng: random.Random, symbol: str, ts, close: float, volume: int
) -> dict:
    high = close * (1 + rng.random() / 500)
    low = close * (1 - rng.random() / 500)
    return make_bar(
        0,
        close,
        symbol=symbol,
        ts=ts,
        open=rng.uniform(low, high),
        high=high,
        low=low,
        volume=volume,
    )


def to_feed_csv(bars: list[dict]) -> str:
    lines = (
        f"{bar['ts']},{bar['open']},{bar['high']},{bar['low']},{bar['close']},{bar['volume']}"
        for bar in bars
    )
    return "\n".join(["Datetime,Open,High,Low,Close,Volume", *lines])


def make_learnable_tables() -> dict[str, list[dict]]:
    """Generate three days of data for three liquid symbols whose closes reverse direction on 95% of bars.

    Also includes duplicates, rows with null keys, and symbols that yield no complete feature row.
    """
    rng, bars_by_symbol = random.Random(1), {}
    for symbol in ("AAA", "BRK-B", "NA"):
        close, direction, bars_by_symbol[symbol] = 50.0, 1, []
        for ts in (
            session_open + minute * MINUTE
            for session_open in SESSION_OPENS[-3:]
            for minute in range(200)
        ):
            direction *= -1 if rng.random() < 0.95 else 1
            close *= 1 + direction * rng.uniform(0.001, 0.002)
            bars_by_symbol[symbol].append(
                _make_random_bar(rng, symbol, ts, close, rng.randint(60_000, 90_000))
            )
    edge_case_bars = [
        make_bar(0, symbol=None),
        make_bar(0, ts=None),
        make_bar(0, symbol="ONE"),
    ]
    edge_case_bars += [
        row | {"symbol": "FLAT", "volume": 70_000}
        for row in bars_by_symbol["AAA"][::10]
    ]
    edge_case_bars += [
        row | {"symbol": "BROKEN", "close": rng.choice(BAD_PRICES[:-1])}
        for row in bars_by_symbol["AAA"][::10]
    ]
    bars = with_bar_ids(
        sorted(
            chain(edge_case_bars, *bars_by_symbol.values()),
            key=lambda row: row["received_at"],
        )
    )
    return {
        "bars": bars + rng.sample(bars, 50),
        "listings": [
            {"listing": "other", "raw_symbol": raw_symbol}
            for raw_symbol in (" aaa", "brk.b", "NA", "IDLE", "ABCDW")
        ],
        "feed_files": [
            {
                "file_id": file_id,
                "symbol": symbol,
                "fetched_at": parse_utc("2024-03-14"),
                "content": to_feed_csv(rows),
            }
            for file_id, (symbol, rows) in enumerate(
                [*bars_by_symbol.items(), ("AAA", bars_by_symbol["AAA"][:100])]
            )
        ],
        "headlines": _make_headlines(rng, ["AAA", "NA"]),
        "sentiment_words": _SENTIMENT_LEXICON,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables with a skewed symbol, a heavily duplicated row, gaps, duplicates, revisions and invalid values."""
    rng = random.Random(2)
    sectors = {"AAA": "tech", "BBB": "tech", "NA": "tech", "FLAT": "tech", "THIN": None}
    return {
        "bars": _make_edge_case_bars(rng),
        "predictions": _make_predictions(rng),
        "headlines": _make_headlines(rng, ["MKT1", " mkt1 ", "AAA", "aaa", None]),
        "sentiment_words": _SENTIMENT_LEXICON,
        "symbol_profiles": [
            {"symbol": symbol, "sector": sector, "industry": sector}
            for symbol, sector in sectors.items()
        ],
        "market_days": [
            {
                "trade_date": session_open.date(),
                "open_at": session_open,
                "close_at": session_open + (20 + 10 * day) * MINUTE,
            }
            for day, session_open in enumerate(SESSION_OPENS[1:])
        ],
        "econ_releases": [
            {
                "release_id": release_id,
                "release_at": release_at,
                "importance": importance,
            }
            for release_id, (release_at, importance) in enumerate(
                [
                    (SESSION_OPENS[1], 3),
                    (SESSION_OPENS[1], 3),
                    (SESSION_OPENS[1] + 9 * MINUTE, 3),
                    (SESSION_OPENS[2], 2),
                    (SESSION_OPENS[2], None),
                    (None, 3),
                ]
                + [
                    (parse_utc("2024-03-08 00:05"), 3),
                    (parse_utc("2024-03-09 23:58"), 3),
                ]
            )
        ],
    }


def _make_edge_case_bars(rng: random.Random) -> list[dict]:
    def make_session_timestamps(step: timedelta, count: int) -> list:
        return [
            session_open - 3 * MINUTE + i * step
            for session_open in SESSION_OPENS
            for i in range(count)
        ]

    timestamps_by_symbol = {
        "MKT1": make_session_timestamps(timedelta(seconds=17.25), 170),
        "^FEAR": make_session_timestamps(5 * MINUTE, 3),
        "THIN": [parse_utc("2024-03-07 23:55") + i * 40 * MINUTE for i in range(120)],
        "HALT": [
            SESSION_OPENS[-1] + minute * MINUTE
            for minute in (-9, 0, 5, 10.01, 14, 21, 200)
        ],
        "ONE": SESSION_OPENS[:1],
        "aaa ": SESSION_OPENS[:3],
    } | dict.fromkeys(("AAA", "BBB", "NA", "FLAT"), make_session_timestamps(MINUTE, 45))
    market_returns = {ts: rng.gauss(0, 0.002) for ts in timestamps_by_symbol["AAA"]}
    rows = []
    for symbol, timestamps in timestamps_by_symbol.items():
        close = 20.0
        for position, ts in enumerate(timestamps):
            close = round(
                close
                * (
                    1
                    + market_returns.get(ts, 0)
                    + rng.gauss(0, 0.3 if symbol == "^FEAR" else 0.002)
                ),
                2,
            )
            row = _make_random_bar(
                rng,
                symbol,
                ts,
                close,
                rng.randint(0, 9) if symbol == "THIN" else rng.randint(1, 200) * 1000,
            )
            if symbol == "FLAT":
                row = make_bar(0, 7.1, symbol=symbol, ts=ts, volume=999_999_999_999_999)
            elif symbol == "MKT1" and 300 <= position < 480:
                row["close"] = None
            elif rng.random() < 0.02:
                row[rng.choice(["open", "high", "low", "close"])] = rng.choice(
                    BAD_PRICES
                )
            elif rng.random() < 0.01:
                row["volume"] = rng.choice([None, -1, 2**40])
            rows.append(row)
    for row in rng.sample(rows, 60):
        rows.append(
            row
            | {"close": rng.choice([None, 21.5]), "received_at": row["ts"] + 4 * MINUTE}
        )
    for row in rng.sample(rows, 60):
        row["received_at"] = min(
            row["ts"] + rng.choice([10, 11, 3000, 9000]) * MINUTE,
            parse_utc("2024-03-14 12:00"),
        )
    rows += [
        make_bar(0, symbol=None),
        make_bar(0, ts=None),
        make_bar(
            0, symbol="EARLY", ts=parse_utc("2024-03-20"), received_at=SESSION_OPENS[0]
        ),
    ]
    rows = with_bar_ids(sorted(rows, key=lambda row: row["received_at"]))
    return rows + rng.sample(rows, 40) + [rows[len(rows) // 2]] * 800


def _make_predictions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "model_name": model_name,
            "symbol": symbol,
            "ts": parse_utc("2024-02-01 22:00")
            + timedelta(days=day)
            + step * 7 * MINUTE,
            "proba": rng.choice(
                [rng.random()] * 6
                + [0.0, 0.45, 0.5, 0.55, 0.57, 0.9, 0.9, 1.0, 1.5, None, math.nan]
            ),
            "fut_ret": rng.choice(
                [rng.gauss(0, 0.01)] * 12 + [0.0, None, math.nan, math.inf]
            ),
        }
        for model_name, symbol, n_days in [
            ("big", "MKT1", 20),
            ("big", "AAA", 3),
            ("small", "AAA", 2),
            ("small", "GONE", 1),
        ]
        for day in range(n_days)
        for step in range(30)
    ]
    rows += [
        row | {"proba": rng.choice([None, rng.random()])}
        for row in rng.sample(rows, 40)
    ]
    rows.append(
        {
            "model_name": "trial",
            "symbol": "AAA",
            "ts": parse_utc("2024-02-02"),
            "proba": 0.3,
            "fut_ret": -0.01,
        }
    )
    rows = [row | {"pred_id": pred_id} for pred_id, row in enumerate(rows)]
    return rows + rng.sample(rows, 40)


_SENTIMENT_LEXICON = [
    {"word": "surges", "score": 0.9},
    {"word": "vækst", "score": 0.4},
    {"word": "loss", "score": -0.7},
]


def _make_headlines(rng: random.Random, symbols: list) -> list[dict]:
    rows = []
    for headline_id in range(120):
        published_at = rng.choice(SESSION_OPENS) + rng.randint(-70, 45) * MINUTE
        words = rng.choices(
            ["SURGES", "Vækst", "loss-making", "lossless", "Q1", "株価"],
            k=rng.randint(0, 5),
        )
        rows.append(
            {
                "headline_id": headline_id,
                "published_at": rng.choice([published_at] * 9 + [None]),
                "received_at": published_at + rng.choice([0, 1, 10, 11]) * MINUTE,
                "symbols": rng.choice(
                    [rng.choices(symbols, k=rng.randint(0, 3))] * 9 + [None]
                ),
                "title": rng.choice([" ".join(words)] * 9 + [None]),
            }
        )
    return rows + rng.sample(rows, 10)
