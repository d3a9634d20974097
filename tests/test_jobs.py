"""Tests for batch job outputs, idempotency and failure recovery, using synthetic input."""

import os
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.made_up_market import to_feed_csv
from tests.support import (
    parse_utc,
    make_bar,
    collect_column,
    collect_records,
    settings,
    create_table_df,
)
from wickline.plans import acquire, history
from wickline.plans.chain import Stage, run_stages
from wickline.queries import sql
from wickline.session import create_small_dataframe
from wickline.sources.feeds import feed_file_name, read_landed_feeds
from wickline.sources.files import Journal
from wickline.sources.scratch import (
    checkpoint_root,
    materialize,
    materialize_and_release,
    scratch_path,
)
from wickline.sources.tables import read_listings, read_table

MINUTES_PER_DAY = 24 * 60


def make_feed_file(
    file_id: int,
    bars: list[dict],
    symbol: str = "AAA",
    fetched: str = "2024-03-09",
    tail: str = "",
) -> dict:
    return {
        "file_id": file_id,
        "symbol": symbol,
        "fetched_at": parse_utc(fetched),
        "content": to_feed_csv(bars) + tail,
    }


def inject_failure_before_commit(patch, applied_day: str | None = None) -> None:
    """Fail the job between the data write and the journal commit, on the first commit or for a given refresh day."""
    original_record = Journal.record

    def failing_record(journal, entry):
        if applied_day is None or applied_day in entry["notes"].get("applied", ()):
            raise InterruptedError
        original_record(journal, entry)

    patch.setattr(Journal, "record", failing_record)


def test_universe_is_normalized_sorted_and_preserved_on_read_failure(
    spark, tmp_path, out
):
    raw_symbols = [
        " aapl ",
        "AAPL",
        "brk.b",
        "BRK-B",
        "\tmsft ",
        "SNOW",
        "GOOGL",
        "ABCDEF",
        "NA",
        "maß",
    ]
    raw_symbols += [
        "ABCDW",
        "ABCDR",
        "ABCDP",
        "ABCDQ",
        "BAC.P",
        "ABCDEFG",
        "ABR$D",
        "A B",
        "",
        None,
    ]
    expected = ["AAPL", "ABCDEF", "BRK-B", "GOOGL", "MASS", "MSFT", "NA", "SNOW"]
    acquire.build_universe(
        create_table_df(
            spark,
            "listings",
            [{"listing": "other", "raw_symbol": symbol} for symbol in raw_symbols],
        ),
        out,
    )
    assert pq.read_table(f"{out}/universe")["symbol"].to_pylist() == expected

    (tmp_path / "listing.txt").write_text("AAA\n")
    listings = read_listings(spark, str(tmp_path / "listing.txt"))
    with pytest.raises(Exception, match="unreadable"):
        acquire.build_universe(listings.where(raise_error("unreadable").isNull()), out)
    assert pq.read_table(f"{out}/universe")["symbol"].to_pylist() == expected


def test_collect_bars_reports_skipped_input_and_overwrites_on_rerun(spark, out):
    files = [
        make_feed_file(
            1, [make_bar(0), make_bar(0), make_bar(MINUTES_PER_DAY)], tail="\nlater,1"
        ),
        make_feed_file(2, []),
        make_feed_file(3, [make_bar(0)], "UNLISTED"),
    ]
    feeds = create_table_df(spark, "feed_files", files)
    universe = create_small_dataframe(spark, [{"symbol": "AAA"}], "symbol string")

    assert (
        acquire.collect_bars(feeds, universe, out, parse_utc("2023-01-01")).count() == 0
    )
    assert not os.path.exists(f"{out}/bars")
    assert (
        acquire.collect_bars(feeds, universe, out, parse_utc("2024-03-09")).count() == 3
    )
    assert (
        acquire.collect_bars(
            feeds, universe, out, parse_utc("2024-03-09"), days=1
        ).count()
        == 1
    )
    assert (
        next(Path(out, "bars").glob("*.csv"))
        .read_text()
        .startswith("Datetime,Open,High,Low,Close,Volume,symbol\n")
    )
    assert pq.read_table(f"{out}/empty_feeds")["file_id"].to_pylist() == [2]
    assert spark.read.parquet(f"{out}/untimed_lines").collect() == [
        (1, 4, "AAA", "no valid Datetime", "later,1")
    ]


def test_zero_byte_landed_file_is_reported_as_empty(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id, content in enumerate(
        [to_feed_csv([make_bar(0)]), "", to_feed_csv([])]
    ):
        (landing_dir / feed_file_name(file_id, "^A B")).write_text(content)
    universe = create_small_dataframe(spark, [{"symbol": "^A B"}], "symbol string")
    assert (
        acquire.collect_bars(
            read_landed_feeds(spark, str(landing_dir)),
            universe,
            out,
            parse_utc("2024-03-09"),
        ).count()
        == 1
    )
    assert collect_column(
        spark.read.parquet(f"{out}/empty_feeds"), "file_id", "file_id"
    ) == [1, 2]


def test_archive_overwrites_only_affected_date_partitions(spark, out):
    initial_bars = [
        make_bar(1, symbol="BBB"),
        make_bar(1),
        make_bar(0, symbol="BBB"),
        make_bar(MINUTES_PER_DAY),
        make_bar(0, ts=None),
    ]
    history.archive_by_day(create_table_df(spark, "bars", initial_bars), out)
    assert pq.read_table(f"{out}/unkeyed_rows").num_rows == 1
    original_files = sorted(Path(out, "archive/date=2024-03-07").glob("*.parquet"))
    written_symbols = [
        symbol
        for path in original_files
        for symbol in pq.read_table(path)["symbol"].to_pylist()
    ]
    assert written_symbols == ["BBB", "AAA", "BBB"]

    archive = history.archive_by_day(
        create_table_df(spark, "bars", [make_bar(MINUTES_PER_DAY + 5, 7.0)]), out
    )
    assert collect_column(archive, "close") == [100.0, 100.0, 100.0, 7.0]
    assert (
        sorted(Path(out, "archive/date=2024-03-07").glob("*.parquet")) == original_files
    )


def test_merge_is_atomic_and_idempotent(spark, out, monkeypatch):
    def read_state() -> list[tuple]:
        return [
            (row["close"], row["change"])
            for row in collect_records(history.read_store(spark, out), "ts")
        ]

    history.initialize_store(
        create_table_df(
            spark,
            "bars",
            [
                make_bar(-MINUTES_PER_DAY, 9.0),
                make_bar(0, 1.0),
                make_bar(1, 2.0),
                make_bar(2, None),
            ],
        ),
        out,
    )
    older_feed = make_feed_file(
        9, [make_bar(1, 5.0), make_bar(3, 5.0)], fetched="2024-03-08"
    )
    newer_feed = make_feed_file(
        1,
        [
            make_bar(0, 1.0),
            make_bar(1, None),
            make_bar(2, None),
            make_bar(3, 6.0),
            make_bar(3, 4.0),
        ],
    )
    feeds = create_table_df(spark, "feed_files", [older_feed, newer_feed])
    initial_state = read_state()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_commit(patch)
        history.merge_feeds(feeds, out)
    assert read_state() == initial_state

    history.merge_feeds(feeds, out)
    expected = [
        (9.0, "unchanged"),
        (1.0, "unchanged"),
        (None, "updated"),
        (None, "unchanged"),
        (4.0, "inserted"),
    ]
    assert read_state() == expected
    history.merge_feeds(feeds, out)
    assert read_state() == [(close, "unchanged") for close, _ in expected]


def test_merging_stale_feed_only_inserts_missing_bars(spark, out):
    history.merge_feeds(
        create_table_df(
            spark,
            "feed_files",
            [make_feed_file(1, [make_bar(0, 10.0)], fetched="2024-03-10")],
        ),
        out,
    )
    history.merge_feeds(
        create_table_df(
            spark,
            "feed_files",
            [
                make_feed_file(
                    2, [make_bar(0, 8.0), make_bar(1, 8.0)], fetched="2024-03-08"
                )
            ],
        ),
        out,
    )
    stored_rows = collect_records(history.read_store(spark, out), "ts")
    assert [(row["close"], row["change"]) for row in stored_rows] == [
        (10.0, "unchanged"),
        (8.0, "inserted"),
    ]


def test_run_stages_resumes_from_first_incomplete_or_changed_stage(spark, out):
    def run_pipeline(middle_days: int, fail_at: str | None = None) -> list[str]:
        started_stages = []

        def make_stage(name: str, stage_settings: dict) -> Stage:
            def run_stage(_: dict) -> dict:
                started_stages.append(name)
                if name == fail_at:
                    raise InterruptedError
                return {name: 1}

            return Stage(name, stage_settings, run_stage)

        stages = [
            make_stage("first", {}),
            make_stage("middle", {"days": middle_days}),
            make_stage("last", {}),
        ]
        assert run_stages(Journal(spark, out), stages) == {
            "first": 1,
            "middle": 1,
            "last": 1,
        }
        return started_stages

    with pytest.raises(InterruptedError):
        run_pipeline(7, fail_at="last")
    assert run_pipeline(7) == ["last"]
    assert run_pipeline(7) == []
    with pytest.raises(InterruptedError):
        run_pipeline(3, fail_at="middle")
    assert run_pipeline(7) == ["middle", "last"]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    checkpoint_root(spark)
    with settings(spark, allow_core_settings), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert scratch_path(spark, "work").startswith(f"{tmp_path}/")


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_and_release_deletes_only_previous_scratch_table(spark):
    previous_df = materialize(spark.range(3))
    scratch_dir = Path(urlparse(previous_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        materialize_and_release(spark.read.parquet(str(scratch_dir)), previous_df)
    assert (
        materialize_and_release(previous_df, previous_df.where("id > 0")).count() == 2
    )
    assert not scratch_dir.exists()
