"""Generate small source tables full of edge cases. All names and malformed payloads are synthetic."""

import json
import random
from datetime import date, timedelta

from tests.builders import INF, NAN, at, epoch_ms, utc_midnight, random_walk

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "padded",
    "PADDED",
    'a,"b"\nc\\',
    "Ünï-€",
    "😀",
    "ｚ",
]
MISSING_VALUES = [None, NAN, INF, -INF]
STEP_MS = {
    "1d": 86_400_000,
    "1h": 3_600_000,
    "1m": 60_000,
    "1D": 86_400_000,
    "": 60_000,
}
END_MS = epoch_ms(at("2025-07-01"))
PAIRS = [
    ("north", "AAA/USD"),
    ("north", "aaa/usd"),
    ("süd /1", "AAA/USD"),
    ("north", ""),
    ("unlisted", "BBB/EUR"),
]
BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '{"error": "slow down"}',
    "<html>busy</html>",
    "[[1,2,3,4,5,6]",
    "[[1,2,3,4,5,6]] and more",
    "[[1,2,3,4,5,6]][[1,2,3,4,5,6]]",
    "[[1,2,3,4,5,6],null]",
    "[1,2,3,4,5,6]",
    "[[]]",
    "[[1,2,3,4,5]]",
    "[[1,2,3,4,5,6,7]]",
    '[[1,2,3,4,5,"6"]]',
    '[[1,2,3,4,5,"NaN"]]',
    "[[1,2,3,4,5,true]]",
    "[[1,2,3,4,5,[6]]]",
    "[[1,2,3,4,5,{}]]",
    "[[null,2,3,4,5,6]]",
    "[[1.5,2,3,4,5,6]]",
]


def generate_edge_case_tables(seed=7):
    """Return the rows of all nine source tables, keyed by table name."""
    rng = random.Random(seed)
    tickers = ["VRYXO-USD", " padded ", "VRYXO-USD", None]
    tables = {
        "daily_quotes": _generate_quotes(rng),
        "exchange_candles": _candles(rng),
        "fetch_requests": _generate_requests(rng),
        "candle_pages": _generate_pages(rng),
        "quote_files": _generate_files(rng),
        "ticks": _generate_ticks(rng),
        "markets": [
            (9 - index, *pair, "AAA", "usd" if index == 2 else "USD", ticker, None)
            for index, (pair, ticker) in enumerate(zip(PAIRS, tickers))
        ],
        "instruments": [
            *((name, None, "coin") for name in EDGE_CASE_NAMES),
            *(
                (name, None, kind)
                for name, kind in (
                    ("TWIN", "all"),
                    ("NEGATIVE", "unknown"),
                    ("FLAT", None),
                )
            ),
        ],
        "exchanges": [
            ("north", "North", ["1d", "1h", "1m"]),
            ("süd /1", "Süd", ["1d"]),
            ("idle", "Idle", []),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_ohlcv(rng, price, num_values):
    """Return open, high, low, one or more closes and volume, with occasional missing or invalid values."""
    values = [price, price + 1, price - 1, *[price] * (num_values - 4), 5.0]
    return [
        rng.choice([*MISSING_VALUES, 0.0, -1.0]) if rng.random() < 0.015 else value
        for value in values
    ]


def _generate_quotes(rng):
    last_date = date(2025, 7, 2)
    base_prices = random_walk(3670, rng.random())
    prices_with_gaps = [
        None if 40 < index % 90 < 75 or index < 5 else price
        for index, price in enumerate(base_prices[:500])
    ]
    prices_by_symbol = {
        "VRYXO-USD": base_prices,
        "TWIN": [price * 2 for price in base_prices[-900:]],
        "NEGATIVE": [
            price - 100 for price in random_walk(400, rng.random(), step=0.01)
        ],
        "HOLES": prices_with_gaps,
        "FLAT": [0.1] * 300,
        "BLANK": [NAN] * 20,
        "SINGLE": [3.0] * 3,
        **{
            name: random_walk(rng.randrange(150, 1300), rng.random(), 2000.0)
            for name in EDGE_CASE_NAMES
        },
    }
    rows = []
    for symbol, prices in prices_by_symbol.items():
        for days_ago, price in enumerate(reversed(prices)):
            quote_date = last_date - timedelta(
                days=days_ago + (400 if symbol == "PADDED" else 0)
            )
            skip_noise = (
                symbol in ("FLAT", "BLANK", "TWIN", "VRYXO-USD") or price is None
            )
            for fetch_hours in {24, *rng.choices([24, 12, 25, 24 * 45], [90, 3, 3, 4])}:
                ohlcv = (
                    [price] * 6
                    if skip_noise
                    else _random_ohlcv(rng, price + fetch_hours % 24 / 8, 6)
                )
                row = (
                    symbol,
                    quote_date,
                    *ohlcv,
                    utc_midnight(quote_date)
                    + timedelta(hours=fetch_hours, microseconds=fetch_hours % 2),
                )
                rows += [row] * (
                    1 if skip_noise else rng.choices([1, 0, 3], [92, 5, 3])[0]
                )
    return rows


def _candles(rng):
    rows = []
    for pair in PAIRS:
        for timeframe, step_ms in STEP_MS.items():
            for bars_ago, price in enumerate(
                random_walk(rng.randrange(1, 300), rng.random()), start=-1
            ):
                for offset_ms in {*rng.choices([0, 1, step_ms - 1], [94, 3, 3], k=2)}:
                    ts_ms = (
                        END_MS
                        - (bars_ago + (2000 if bars_ago > 150 else 0)) * step_ms
                        + offset_ms
                    )
                    for version in {*rng.choices([0, 1], [9, 1], k=2)}:
                        fetched_at = at("2025-06-20") + timedelta(
                            days=9 * version, seconds=rng.randrange(9)
                        )
                        row = (
                            *pair,
                            timeframe,
                            ts_ms,
                            *_random_ohlcv(rng, price, 5),
                            fetched_at,
                        )
                        rows += [row] * rng.choices([1, 0, 2], [90, 6, 4])[0]
    return [
        *rows,
        (*PAIRS[0], "1d", -86_400_001, 1.0, 1.0, 1.0, 1.0, 0.0, at("2025-06-20")),
    ]


def _generate_requests(rng):
    timestamps = [
        "2025-06-30T00:00:00Z",
        "2025-06-30T00:00:00.000999Z",
        "2025-06-30T05:30:00.001+05:30",
        "2025-06-29T16:00:00.5-08:00",
        "2025-06-30T00:00:00",
        "2025-06-30 00:00:00Z",
        "2025-06-30T00:00:00Z\n",
        "2025-02-30T00:00:00Z",
        "2025-06-30T00:00:00.1234567Z",
        None,
    ]
    pairs = [*PAIRS, (None, "AAA/USD"), ("north", None), ("idle", "AAA/USD")]
    day_counts = [None, 1, 3, 90, 0, -5, 2**31 - 1]
    random_requests = [
        (
            request_id,
            *rng.choice(pairs),
            rng.choice([None, *STEP_MS]),
            rng.choice(day_counts),
            rng.choice(timestamps),
        )
        for request_id in range(10, 130)
    ]
    return [*random_requests, (2, *PAIRS[0], "1m", 1, "2025-06-28T19:59:00Z")]


def _generate_pages(rng):
    def make_payload(timestamps):
        prices = random_walk(len(timestamps), rng.random())
        rows = [
            [ts_ms, *[price] * 3, rng.choice([price] * 30 + [None]), 5]
            for ts_ms, price in zip(timestamps, prices)
        ]
        return json.dumps(rows, indent=rng.choice([None, 1]))

    pages = []
    for request_id, num_full_pages, last_payload in (
        (1, 5, "[]"),
        (2, 4, "[]"),
        (3, 2, "<html>"),
        (4, 1, None),
    ):
        cursor = END_MS - 5120 * 60_000
        for page_index in range(num_full_pages):
            timestamps = [
                END_MS - (5120 - 1000 * page_index - index) * 60_000
                for index in range(1000)
            ]
            pages += [
                (request_id, *PAIRS[0], "1m", cursor, payload)
                for payload in (make_payload(timestamps), "[[1,2")
            ]
            cursor = timestamps[-1] + 1
        pages.append(
            (
                request_id,
                *PAIRS[0],
                "1m",
                cursor,
                last_payload or make_payload(timestamps[::-1]),
            )
        )
    for page_index in range(40):
        timeframe = rng.choice(["1d", "1h", "2w"])
        timestamps = [
            END_MS - rng.randrange(-4, 30) * STEP_MS.get(timeframe, 1)
            for _ in range(12)
        ]
        pages.append(
            (
                rng.randrange(10, 40),
                *rng.choice(PAIRS),
                timeframe,
                page_index % 2,
                make_payload(timestamps),
            )
        )
    mixed_notation_payload = f" [ [{END_MS - 60_000}.0, 1e2, 1E+2, 0.5, -0, null] ]\n"
    pages += [
        (200 + index, *PAIRS[1], "1m", 0, payload)
        for index, payload in enumerate([mixed_notation_payload, *BAD_PAYLOADS])
    ]
    fetch_times = [
        at(text)
        for text in (
            "2025-06-20",
            "2025-06-25",
            "2025-06-30T23:59:59",
            "2025-07-01",
            "2025-07-02",
        )
    ]
    return [
        (page_id, *page[:4], 0, *page[4:], rng.choice(fetch_times))
        for page_id, page in enumerate(pages)
    ]


def _generate_files(rng):
    headers = [
        "Date,Open,High,Low,Close,Volume",
        "\ufeff TIMESTAMP , close",
        "close,timestamp,date,Close",
        "Date,Close,Volume (USD),volume-usd,(-),,_é a_",
        "Date,Close/Last",
        "Close,Open",
        "",
    ]
    numeric_strings = ["1.5", " 2 ", "+3.", "-.5e1", "1E3"] * 8
    numeric_strings += ["", "NULL", "nAn", "n/a", "1e999", "0x1F", "1d", "1\t", "inf"]

    def generate_field(column_name):
        quote_date = date(2025, 6, 30) - timedelta(days=rng.randrange(60))
        if column_name == "date":
            return rng.choice(
                [str(quote_date)] * 12
                + ["2025-02-30", "2025-6-1", f"{quote_date}T00:00", "Date", ""]
            )
        if column_name == "timestamp":
            return rng.choice(
                [str(epoch_ms(utc_midnight(quote_date)) + 5)] * 12 + ["-1", "1.5", ""]
            )
        return rng.choice(numeric_strings)

    bodies = [None, "", "\ufeff", "Date,Close"]
    for header in headers * 3:
        column_names = [name.strip(" \ufeff").lower() for name in header.split(",")]
        lines = [
            ",".join(
                map(generate_field, column_names + ["more"] * (rng.random() < 0.05))
            )
            for _ in range(25)
        ]
        bodies.append(rng.choice(["\n", "\r\n"]).join([header, *lines, "", header, ""]))
    symbols = ["HOLES", "BLANK", " padded ", "NEW"]
    return [
        (
            file_id,
            rng.choice(symbols),
            body,
            at(rng.choice(["2025-01-01", "2025-02-01"])),
        )
        for file_id, body in enumerate(bodies)
    ]


def _generate_ticks(rng):
    rows = []
    for seq, price in enumerate(random_walk(2500, rng.random()), start=-50):
        ts = at("2025-06-28") + timedelta(
            minutes=5 * rng.randrange(900), microseconds=rng.choice([0, 0, 0, -1])
        )
        delay = timedelta(
            seconds=rng.choice(
                [0, 0, 0, 1.5, -0.4, -1e-6, 600, 900, 900.000001, 4200, 90_000]
            )
        )
        price, size = (
            rng.choice([value] * 40 + [*MISSING_VALUES, 0.0, -2.0])
            for value in (price, 0.25)
        )
        symbol = rng.choice(["AAA/USD"] * 3 + EDGE_CASE_NAMES[:3])
        exchange = rng.choice(["north", "", "North"])
        rows += [(seq, exchange, symbol, ts, price, size, ts + delay)] * rng.choice(
            [1, 1, 2]
        )
    return rows
