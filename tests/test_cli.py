"""Tests for the command-line interface."""

import re

import pytest

from crosstide.cli import main
from tests.builders import (
    ZIGZAG_PRICES,
    day,
    epoch_ms,
    utc_midnight,
    page,
    quotes,
    tick,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys, data_root, tmp_path):
    """Return a function that runs a CLI command and returns its exit status and stdout.

    IN and OUT are placeholders for the input and output directories.
    """
    placeholder_paths = {"IN": data_root / "sf0.001", "OUT": tmp_path}

    def run_command(command_line):
        argv = [
            re.sub("^(IN|OUT)", lambda match: str(placeholder_paths[match[0]]), arg)
            for arg in command_line.split()
        ]
        return main(argv), capsys.readouterr().out

    return run_command


def test_refresh_reports_five_tables_written(run):
    feed_args = "--quotes IN/daily_quotes.parquet --pages IN/candle_pages.parquet"
    status, output = run(f"refresh {feed_args} --target OUT --as-of 2025-07-01")
    assert status == 0 and output.count(": written") == 5


def test_signals_and_candles_jobs_apply_filter_options(run):
    job_args = "--target OUT --as-of 2025-07-01 --days 30 --symbols none"
    assert (
        run(f"signals --quotes IN/daily_quotes.parquet {job_args}")[1].count("skipped")
        == 4
    )
    assert (
        "raw_ohlcv_emas: skipped"
        in run(f"candles --pages IN/candle_pages.parquet {job_args}")[1]
    )


def test_refresh_and_dashboard_apply_series_span_bin_format_and_filter_options(
    run, tmp_path
):
    # Z crosses upward on December 31, January 2 and January 4, and downward on the day after each.
    write_parquet(
        tmp_path / "quotes",
        quotes("Z", ZIGZAG_PRICES, day(-3)) + quotes("OTHER", ZIGZAG_PRICES),
        "daily_quotes",
    )
    candles = [(epoch_ms(utc_midnight(day(n))), 1.0) for n in range(4)]
    series_keys = [
        ("north", "A", "1d"),
        ("south", "A", "1d"),
        ("north", "B", "1d"),
        ("north", "A", "1h"),
    ]
    pages = [
        page(n, candles, "2020-01-05", series_key)
        for n, series_key in enumerate(series_keys)
    ]
    write_parquet(tmp_path / "pages", pages, "candle_pages")
    common_args = "--as-of 2020-02-01 --spans 10 30 100 --format csv --options sep=;"

    refresh_args = (
        "--symbols Z --exchanges north --pairs A --timeframes 1d --bins 0 2 3"
    )
    status, output = run(
        f"refresh --quotes OUT/quotes --pages OUT/pages --target OUT/tables {refresh_args} {common_args}"
    )
    assert status == 0 and re.findall(r"\d+", output) == ["4", "12", "8", "4", "3"]
    (histogram_path,) = (tmp_path / "tables" / "crossover_interval_distribution").glob(
        "*.csv"
    )
    header, *lines = histogram_path.read_text().splitlines()
    assert header.endswith("golden_cross_30_100;death_cross_30_100")
    assert lines == ["Z;0;0-1;0;0;0;0", "Z;1;2-2;2;2;2;2", "Z;2;3+;0;0;0;0"]

    filter_args = "--chart-from 2020-01-02 --chart-until 2020-01-04 --years 2019 --categories golden death"
    status, output = run(
        f"dashboard --dataset OUT/tables --target OUT/visuals {filter_args} {common_args}"
    )
    row_counts = {
        name: int(count) for name, count in re.findall(r"(\w+): written, (\d+)", output)
    }
    interval_counts = {"bullish": 0, "bearish": 0, "golden": 2, "death": 2}
    assert row_counts == {
        "chart": 2,
        **interval_counts,
        "statistics": 4,
        "cards": 1,
        "by_year": 2,
        "yearly_counts": 2,
    }


@pytest.mark.parametrize(
    "option", ["--spans 50 20 200", "--bins 10 20", "--options sep"]
)
def test_rejects_invalid_options(run, option):
    with pytest.raises(SystemExit):
        run(
            f"signals --quotes IN/daily_quotes.parquet --target OUT --as-of 2025-07-01 {option}"
        )


def test_query_accepts_only_applicable_dashboard_filters(run):
    assert (
        "BEARISH"
        in run("query category_interval_table --tables IN --category bearish")[1]
    )
    assert set(
        re.findall(
            r"(\d{4})-", run("query crosses_in_years --tables IN --years 2024")[1]
        )
    ) == {"2024"}
    chart_output = run(
        "query price_and_emas_chart --tables IN --chart-from 2025-05-01 --chart-until 2025-05-03"
    )[1]
    assert set(re.findall(r"\d{4}-\d\d-\d\d", chart_output)) == {
        "2025-05-01",
        "2025-05-02",
    }
    with pytest.raises(SystemExit, match="takes no --years"):
        run("query signal_cards --tables IN --years 2024")


def test_compacts_live_table(run, tmp_path):
    for page_id in (1, 2):
        write_parquet(
            tmp_path / "landing" / f"{page_id}.parquet",
            [page(page_id, [(0, 1.0)])],
            "candle_pages",
        )
        run("watch pages --landing OUT/landing --folder OUT/live")
    assert (
        run("compact pages --folder OUT/live")[0] == 0
        and (tmp_path / "live" / "candles" / "base=2").is_dir()
    )


def test_failed_table_sets_nonzero_exit_status(run):
    assert run("query series_profile --tables IN --namespace missing") == (
        1,
        "series_profile: failed, 0 rows\n",
    )


def test_query_respects_as_of_date(run):
    status, output = run("query signal_cards --tables IN --as-of 2025-06-15")
    assert (
        status == 0 and "days_since_last_cross" in output and "2025-06-2" not in output
    )


def test_help_includes_query_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert (
        "whipsaw_rates\n    How often each symbol's signals are reversed"
        in capsys.readouterr().out
    )


def test_query_writes_dashboard_captions_as_column_names(spark, run, tmp_path):
    assert run("query crossover_intervals --tables IN --target OUT --captions")[0] == 0
    captions = [
        "symbol",
        "Category_Num",
        "Current Date",
        "Category",
        "Previous Date",
        "Days Between",
    ]
    assert spark.read.parquet(str(tmp_path / "crossover_intervals")).columns == captions


def test_update_writes_run_state(run, tmp_path):
    assert (
        run("update --quotes IN/daily_quotes.parquet --folder OUT --as-of 2025-07-01")[
            0
        ]
        == 0
    )
    assert (tmp_path / "state" / "run=20250701").is_dir()


def test_generates_alerts_from_ingested_ticks(spark, run, tmp_path):
    ticks = [
        tick(hour, f"{hour:02}:30:00", price)
        for hour, price in enumerate(ZIGZAG_PRICES)
    ]
    write_parquet(tmp_path / "landing" / "ticks.parquet", ticks, "ticks")
    assert (
        run(
            "watch candles --landing OUT/landing --folder OUT/live --max-bytes-per-batch 1000000"
        )[0]
        == 0
    )
    assert run("alerts --folder OUT/live")[0] == 0
    assert spark.read.parquet(str(tmp_path / "live" / "alerts")).count() == 10
