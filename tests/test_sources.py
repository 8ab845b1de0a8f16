"""Tests for API pages, pagination cursors, CSV files and archives. The malformed payloads and files are synthetic."""

from datetime import date, datetime

import pytest

from crosstide.operators.fetches import filter_new_candles, resolve_pagination
from crosstide.sources.archives import FORMAT_OPTIONS, read_archive, write_archive
from crosstide.sources.pages import (
    bad_pages,
    get_latest_page_candles,
    page_candles,
    parse_pages,
)
from crosstide.sources.quote_files import (
    filter_valid_lines,
    parse_quote_files,
    rejected_lines,
)
from tests.awkward import BAD_PAYLOADS, EDGE_CASE_NAMES
from tests.builders import (
    DEFAULT_SERIES_KEY,
    at,
    make_candle,
    day,
    page,
    make_quote,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def parse_page_rows(spark, *pages):
    return parse_pages(table(spark, pages, "candle_pages"))


def test_parses_page_into_candles_and_accepts_empty_page(spark):
    pages_df = parse_page_rows(
        spark, page(1, "[[1704067200000,1,3,0.5,2,null]]"), page(2, "[]")
    )
    candles_df = page_candles(pages_df).select(
        "position", "ts", "open", "high", "low", "close", "volume"
    )
    assert collect_sorted_rows(candles_df) == [
        (0, datetime(2024, 1, 1), 1.0, 3.0, 0.5, 2.0, None)
    ]
    assert bad_pages(pages_df).isEmpty()


def test_invalid_pages_are_rejected_entirely_with_reason(spark):
    invalid_json = [
        "[[1,2,3,4,5,6],]",
        "[[1,2,3,4,5,NaN]]",
        "[[1,2,3,4,5,06]]",
        "[[1,2,3,4,5,+6]]",
        "[[1,2,3,4,5,'6']]",
    ]
    payloads = [
        *BAD_PAYLOADS,
        *invalid_json,
        "[[1e30,2,3,4,5,6]]",
        "[[1,2,3,4,5,6],[2,2,3,4,5]]",
    ]
    pages_df = parse_page_rows(
        spark, *(page(page_id, payload) for page_id, payload in enumerate(payloads))
    )
    assert page_candles(pages_df).isEmpty()
    reasons = dict(collect_sorted_rows(bad_pages(pages_df).select("payload", "reason")))
    assert set(reasons) == set(payloads)
    expected_reasons = {
        None: "no_payload",
        "<html>busy</html>": "not_an_array",
        "[[1,2,3,4,5,6]": "malformed",
        "[[1,2,3,4,5]]": "bad_row_length",
        "[[null,2,3,4,5,6]]": "bad_time",
    }
    assert expected_reasons.items() <= reasons.items()


def test_parses_very_large_page(spark):
    assert (
        page_candles(
            parse_page_rows(spark, page(1, [(ms, 1.5) for ms in range(50_000)]))
        ).count()
        == 50_000
    )


def test_deduplicates_candles_by_latest_fetch_then_page_then_position(spark):
    pages_df = parse_page_rows(
        spark,
        page(9, [(0, 1.0)], "2020-06-01"),
        page(1, [(0, 2.0), (1, 2.0)], "2020-06-02"),
        page(2, [(1, 3.0), (2, 3.0), (2, None)], "2020-06-02"),
    )
    assert_same_rows(
        get_latest_page_candles(pages_df).select("ts_ms", "close"),
        [(0, 2.0), (1, 3.0), (2, None)],
    )


def test_filter_new_candles_keeps_only_candles_after_cursor(spark):
    other_series = ("north", "BBB/USD", "1h")
    incoming = [
        make_candle(99, 1.0),
        make_candle(100, 2.0),
        make_candle(101, 3.0),
        make_candle(5, 4.0, series=other_series),
    ]
    new_df = filter_new_candles(
        *(
            table(spark, rows, "exchange_candles")
            for rows in (incoming, [make_candle(100, None)])
        )
    )
    assert collect_sorted_rows(new_df.select("close")) == [(3.0,), (4.0,)]


def test_resolve_pagination_follows_cursor_to_last_page(spark):
    def make_full_page(start_ms):
        return start_ms, [(start_ms, 1.0), (start_ms + 1, 1.0)]

    pages_by_request = {
        1: [*map(make_full_page, range(0, 74, 2)), (74, [(74, 1.0)])],
        2: [make_full_page(0), (2, "[]"), make_full_page(4)],
        3: [make_full_page(0), (2, "<html>"), make_full_page(4)],
        4: [make_full_page(0), (2, [(5, 1.0), (0, 1.0)])],
        5: [make_full_page(0), make_full_page(2), make_full_page(4)],
        6: [(0, None)],
        7: [make_full_page(0), (0, [(8, 1.0)]), (0, "[[")],
    }
    page_specs = [
        (request_id, ms, payload)
        for request_id, pages in pages_by_request.items()
        for ms, payload in pages
    ]
    pages_df = parse_page_rows(
        spark,
        *(
            page(n, payload, request_id=r, since_ms=ms)
            for n, (r, ms, payload) in enumerate(page_specs)
        ),
    )
    requests_df = table(
        spark,
        [
            (5, *DEFAULT_SERIES_KEY, 1, "1970-01-01T00:00:00.002Z"),
            (1, *DEFAULT_SERIES_KEY, 1, "soon"),
        ],
        "fetch_requests",
    )
    assert collect_sorted_rows(
        resolve_pagination(pages_df, requests_df, page_size=2)
    ) == [
        (1, "complete", 38, 75, 75),
        (2, "complete", 1, 2, 2),
        (3, "interrupted", 1, 2, 2),
        (4, "stuck", 2, 4, 1),
        (5, "complete", 2, 4, 4),
        (6, "interrupted", 0, 0, 0),
        (7, "complete", 1, 1, 9),
    ]


def test_quote_files_and_lines_are_parsed_or_rejected_with_reason(spark):
    file_contents = [
        "\ufeff CLOSE ,Date,close\r\n1.5,2024-01-02,9\r\n\r\nn/a,2024-01-03,9\r\n"
        "1,2024-02-30,9\r\n1\r\nNaN,2024-01-04,x",
        "timestamp,close\n-1,2\n999999999999999999999,2\n900000000000000000,2",
        None,
        "Date,Open\n2024-01-02,1",
        "Close\n1",
    ]
    file_rows = [
        (file_id, "A", content, at("2024-02-01"))
        for file_id, content in enumerate(file_contents)
    ]
    lines_df = parse_quote_files(table(spark, file_rows, "quote_files"))
    assert_same_rows(
        filter_valid_lines(lines_df).select(
            "file_id", "line_no", "date", "open", "close"
        ),
        [
            (0, 2, date(2024, 1, 2), None, 1.5),
            (0, 7, date(2024, 1, 4), None, None),
            (1, 2, date(1969, 12, 31), None, 2.0),
        ],
    )
    assert collect_sorted_rows(
        rejected_lines(lines_df).select("file_id", "line_no", "reason")
    ) == [
        (0, 4, "bad_number"),
        (0, 5, "bad_date"),
        (0, 6, "wrong_field_count"),
        (1, 3, "bad_date"),
        (1, 4, "bad_date"),
        (2, 1, "empty_file"),
        (3, 1, "no_close_field"),
        (4, 1, "no_time_field"),
    ]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_archive_round_trip_is_lossless(spark, tmp_path, file_format):
    symbols = [
        *EDGE_CASE_NAMES,
        "a\r\nb\r",
        "#hash",
        "null",
        "symbol",
        '"',
        '""',
        "\\N",
        "\t",
    ]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, None]
    rows = [
        make_quote(symbol, day(200 * i), price, at("2025-03-30T01:30:00.000001"))
        for symbol in symbols
        for i, price in enumerate(prices)
    ]
    quotes_df = table(spark, rows, "daily_quotes")
    path = str(tmp_path / "archive")
    write_archive(quotes_df, path, file_format)
    assert_same_rows(read_archive(spark, path, file_format), quotes_df, tolerance=0)

    filtered_df = read_archive(
        spark, path, file_format, ["", "padded"], day(200), day(600)
    )
    assert_same_rows(
        filtered_df.select("symbol", "quote_date"),
        [(s, day(n)) for s in ("", "padded") for n in (200, 400)],
    )


def test_read_archive_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        read_archive(spark, str(tmp_path), "xml")
