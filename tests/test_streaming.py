"""Tests that streaming job output is unaffected by micro-batch boundaries, failures and restarts."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from crosstide.queries import live_sql
from crosstide.sinks import files
from crosstide.sinks.runs import RunTable
from crosstide.sources.tables import read_table, read_table_stream
from crosstide.streaming.alerts import AlertStream
from crosstide.streaming.candles import CandleStream
from crosstide.streaming.cards import CardStream
from crosstide.streaming.daily import EmaStream, SignalStream
from crosstide.streaming.pages import PageStream
from crosstide.streaming.replay import replay
from crosstide.streaming.silences import SilenceStream
from crosstide.streaming.triggers import await_queries, start_query
from tests import brute_force
from tests.builders import (
    HOUR_MS,
    ZIGZAG_PRICES,
    make_candle,
    day,
    utc_midnight,
    page,
    make_quote,
    quotes,
    random_walk,
    tick,
    write_parquet,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.faults import stopped_at


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes rows to a new file in the landing directory and returns a stream over that directory."""
    file_numbers = count()

    def write_batch(table_name, *rows):
        write_parquet(
            tmp_path / "landing" / f"{next(file_numbers)}.parquet", rows, table_name
        )
        return read_table_stream(spark, str(tmp_path / "landing"), table_name)

    return write_batch


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_candle_stays_open_for_grace_period_despite_clock_skew(spark, land, folder):
    job = CandleStream(spark, folder)
    tick_at_deadline = tick(4, "00:00:01", 4.0, received_at="01:10:00")
    batches = [
        [tick(1, "00:30:00", 1.0), tick(2, "01:10:05", 2.0, received_at="01:09:50")],
        [tick(3, "01:10:06", 3.0, received_at="01:09:55"), tick_at_deadline],
        [tick_at_deadline],
    ]
    for batch in batches:
        await_queries(job.start(land("ticks", *batch)))
    assert job.candles().isEmpty()

    await_queries(
        job.start(
            land(
                "ticks",
                tick(5, "00:59:00", 5.0, received_at="01:10:01"),
                tick(6, "01:11:00", 6.0),
            )
        )
    )
    assert collect_sorted_rows(job.candles()) == [
        ("AAA/USD", datetime(2020, 1, 1), 4.0, 4.0, 1.0, 1.0, 2.0, 2)
    ]
    assert collect_sorted_rows(job.late_ticks().select("seq")) == [(5,)]


def test_candle_closes_only_on_priced_tick_received_after_deadline(spark, land, folder):
    job = CandleStream(spark, folder)
    future_tick = tick(2, "05:00:00", 2.0, received_at="00:31:00")
    await_queries(
        job.start(
            land(
                "ticks", tick(1, "00:30:00", 1.0), future_tick, tick(3, "01:10:00", 3.0)
            )
        )
    )
    await_queries(job.start(land("ticks", tick(4, "01:10:00.000001", None))))
    assert job.candles().isEmpty()
    await_queries(
        job.start(
            land("ticks", tick(5, "00:40:00", 5.0, received_at="01:10:00.000001"))
        )
    )
    assert collect_sorted_rows(job.candles().select("open", "close", "trades")) == [
        (1.0, 1.0, 1)
    ]


def test_out_of_order_ticks_are_aggregated_or_marked_late_exactly_once(
    spark, land, folder
):
    job = CandleStream(spark, folder)
    on_time_tick = tick(1, "00:10:00", 1.0)
    delayed_tick = tick(2, "00:59:00", 2.0, received_at="01:09:58")
    late_tick = tick(3, "00:20:00", 3.0, received_at="01:10:05")
    await_queries(job.start(land("ticks", on_time_tick, late_tick, late_tick)))
    ticks_df = land(
        "ticks",
        delayed_tick,
        on_time_tick,
        late_tick,
        tick(4, "01:30:00", 4.0),
        tick(5, "02:30:00", 5.0),
    )
    with stopped_at(
        RunTable,
        "write",
        lambda run_table, *_: run_table.path.endswith("candles"),
        after=True,
    ):
        await_queries(job.start(ticks_df))
    await_queries(job.start(ticks_df))
    await_queries(job.start(land("ticks", delayed_tick)))
    assert_same_rows(job.candles().select("close", "trades"), [(1.0, 1), (4.0, 1)])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/late_ticks").select("seq")
    ) == [(2,), (3,)]


def test_single_symbol_batch_updates_state_for_that_symbol_only(spark, land, folder):
    job = SignalStream(spark, folder)
    await_queries(
        job.start(
            land(
                "daily_quotes",
                *(row for symbol in "ABC" for row in quotes(symbol, ZIGZAG_PRICES[:2])),
            )
        )
    )
    await_queries(
        job.start(land("daily_quotes", make_quote("B", day(2), ZIGZAG_PRICES[2])))
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/signal_state/run=1").select("symbol")
    ) == [("B",)]
    await_queries(
        job.start(land("daily_quotes", make_quote("A", day(3), ZIGZAG_PRICES[2])))
    )
    assert collect_sorted_rows(job.events().select("symbol", "category_num")) == [
        ("A", 1),
        ("A", 3),
        ("B", 1),
        ("B", 3),
    ]


def test_alerts_resume_after_restart_and_ignore_old_candles(spark, tmp_path, folder):
    schema = "symbol string, ts timestamp, close double"
    job = AlertStream(spark, folder)
    prices = [None, *ZIGZAG_PRICES[:3], None, *ZIGZAG_PRICES[3:]]
    rows = [
        ("Z", utc_midnight(day(0)) + timedelta(hours=hour), price)
        for hour, price in enumerate(prices)
    ]
    for batch_index, batch in enumerate([rows[:1], rows[:5][::-1], rows[2:]]):
        write_parquet(tmp_path / "candles" / f"{batch_index}.parquet", batch, schema)
        await_queries(
            job.start(
                spark.readStream.schema(schema).parquet(str(tmp_path / "candles"))
            )
        )
    alerts = collect_sorted_rows(job.alerts().select("ts", "category_num"))
    assert [
        (ts.hour, category_num) for ts, category_num in alerts
    ] == brute_force.find_crossovers(prices)


def test_quotes_are_deduplicated_across_batches(spark, land, folder):
    job = EmaStream(spark, folder)
    noon = utc_midnight(day(3)) + timedelta(hours=12)
    duplicate_quote = make_quote("A", day(2), 31.0)
    late_quote = make_quote("A", day(1), 9.0, noon)
    unfinished_quote = make_quote("A", day(3), 9.0, noon)
    for batch in (
        [make_quote("A", day(0), 10.0), duplicate_quote],
        [duplicate_quote],
        [duplicate_quote, late_quote, unfinished_quote],
    ):
        await_queries(job.start(land("daily_quotes", *batch)))
    assert_same_rows(
        job.emas().select("quote_date", "status", "ema_20"),
        [
            (day(0), "accepted", 10.0),
            (day(2), "accepted", 12.0),
            (day(1), "late", None),
            (day(3), "unfinished", None),
        ],
    )


@pytest.mark.parametrize(
    ("job_type", "name", "result", "statement"),
    [
        (SignalStream, "daily_quotes", SignalStream.events, live_sql.STREAM_SIGNALS),
        (EmaStream, "daily_quotes", EmaStream.emas, live_sql.STREAM_EMAS),
        (SilenceStream, "ticks", SilenceStream.silences, live_sql.STREAM_FEED_SILENCES),
    ],
    ids=["signals", "emas", "silences"],
)
def test_retrying_written_but_uncommitted_batch_is_idempotent(
    spark, folders, tmp_path, job_type, name, result, statement
):
    job = job_type(spark, str(tmp_path / "job"))
    source_df = read_table(spark, folders["awkward"], name)
    for batch_index, stream_df in enumerate(
        replay(source_df, name, str(tmp_path / "replay"), deliveries=3)
    ):
        if batch_index == 1:
            with stopped_at(RunTable, "write", after=True):
                await_queries(job.start(stream_df))
        await_queries(job.start(stream_df))
    assert_same_rows(result(job), run_duckdb_query(statement, folders["awkward"])[1])


def test_late_page_does_not_overwrite_newer_data_and_bad_page_is_quarantined_once(
    spark, land, folder
):
    job = PageStream(spark, folder)
    await_queries(
        job.start(land("candle_pages", page(1, [(1, 1.0), (2, 1.0)], "2020-06-02")))
    )
    pages_df = land(
        "candle_pages",
        page(2, [(1, 2.0), (3, 2.0)], "2020-06-01"),
        page(3, [(2, 3.0)]),
        page(4, "[["),
    )
    with stopped_at(files, "move", lambda _, source, target: "load=" in target):
        await_queries(job.start(pages_df))
    await_queries(job.start(pages_df))
    job.compact()
    assert_same_rows(
        job.candles().select("close", "page_id"), [(1.0, 1), (3.0, 3), (2.0, 2)]
    )
    assert collect_sorted_rows(job.bad_pages().select("page_id", "reason")) == [
        (4, "malformed")
    ]


def test_cards_reflect_late_and_revised_bars(spark, land, folder):
    job = CardStream(spark, folder)
    prices = random_walk(200, 4)
    other_series = ("north", "GONE/USD", "1d")

    def make_bar(index, fetched_at="2020-06-01"):
        return make_candle(index * 24 * HOUR_MS, prices[index], fetched_at)

    def build_expected_card():
        last_index = max(
            index for index, price in enumerate(prices) if price is not None
        )
        cross_index, category_num = max(
            brute_force.find_crossovers(prices), key=lambda event: (event[0], -event[1])
        )
        last_ts, cross_ts = (
            datetime(1970, 1, 1) + timedelta(days=index)
            for index in (last_index, cross_index)
        )
        emas = [brute_force.emas(prices, span)[last_index] for span in (20, 50, 200)]
        return [
            (
                "north",
                "AAA/USD",
                "1h",
                last_ts,
                prices[last_index],
                *emas,
                cross_ts,
                category_num,
            )
        ]

    await_queries(
        job.start(
            land(
                "exchange_candles",
                *map(make_bar, [*range(70), *range(130, 200)]),
                make_candle(0, 1.0, series=other_series),
            )
        )
    )
    assert job.cards().count() == 2

    late_candles_df = land(
        "exchange_candles",
        *map(make_bar, range(70, 130)),
        make_candle(0, None, "2020-06-02", other_series),
    )
    with stopped_at(files, "move", lambda _, source, target: "closings" in source):
        await_queries(job.start(late_candles_df))
    await_queries(job.start(late_candles_df))
    assert_same_rows(job.cards(), build_expected_card())

    job.compact()
    prices[175:] = [None] * 25
    stale_candle = make_candle(160 * 24 * HOUR_MS, 1.0, "2020-01-01")
    await_queries(
        job.start(
            land(
                "exchange_candles",
                stale_candle,
                *(make_bar(index, "2020-06-03") for index in range(175, 200)),
            )
        )
    )
    assert_same_rows(job.cards(), build_expected_card())


def test_running_job_reports_feed_silence_when_ticks_resume(spark, land, folder):
    job = SilenceStream(spark, folder)
    (query,) = job.start(
        land("ticks", tick(1, "00:00:00", 1.0), tick(2, "00:15:00", None)),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert job.silences().isEmpty()
        land(
            "ticks",
            tick(3, "00:20:00", 1.0, exchange="south"),
            tick(4, "00:30:00.000001", 1.0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.silences().select("exchange_id", "silent_seconds")
    ) == [("north", 900)]


def test_await_queries_raises_on_failure_and_stops_remaining_queries(
    spark, land, folder
):
    ticks_df = land("ticks", tick(1, "00:00:00", 1.0))
    outputs = {
        "sound": ticks_df,
        "broken": ticks_df.selectExpr("raise_error('made to fail') IS NULL AS failed"),
    }
    queries = [
        start_query(df.writeStream.format("noop"), f"{folder}/{name}", "1 second")
        for name, df in outputs.items()
    ]
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)
