"""Tests for the CLI, including a live scan of a feed backed by local files."""

import json

import pytest

from tests.support.compare import values
from tests.support.tables import item, write_tables
from tidebook.cli import main
from tidebook.sources.environment import HISTORY, POLL_LOG, Environment


def test_list_describes_every_job(capsys):
    main(["list"])
    assert "history_frame             Compute the statistics" in capsys.readouterr().out


def test_run_saves_a_result(spark, awkward_dir, output):
    main(
        [
            "run",
            "history_frame",
            "--data",
            awkward_dir,
            "--set",
            "frame_time=7",
            "--save",
            output,
        ]
    )
    assert set(values(spark.read.parquet(output), "datetime")) == {7}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["run", "side_stats"], "side_stats takes no output"),
        (["scan", "--address-template", "file:///feed"], "No {} for the region id"),
        (
            ["scan", "--address-template", "{}", "--environment", "draft"],
            "unreadable entry",
        ),
    ],
)
def test_invalid_arguments_exit_with_an_error_message(
    spark, awkward_dir, output, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", awkward_dir, "--output", output])
    assert complaint in capsys.readouterr().err


def test_scan_tracks_feed_changes_until_reset(spark, tmp_path, output):
    entries = [
        dict(entry_id=n, environment="dev", region_label="a", region_text=text)
        for n, text in enumerate(["+8", "7", "08"])
    ]
    data_dir = write_tables(tmp_path / "config", region_config=entries)
    environment_args = ["--output", output, "--environment", "dev"]
    scan_args = [
        "scan",
        "--once",
        "--data",
        data_dir,
        "--address-template",
        tmp_path.as_uri() + "/{}",
    ]
    next_link = {"href": (tmp_path / "more").as_uri()}
    (tmp_path / "8").write_text(json.dumps({"items": [item(1)], "next": next_link}))
    (tmp_path / "7").write_text(json.dumps({"items": [item(2), item(3)]}))

    for ask in (12, 11):
        (tmp_path / "more").write_text(
            json.dumps({"items": [item(2, buy=False, price=ask)]})
        )
        main([*scan_args, *environment_args])

    environment = Environment(spark, output, "dev")
    assert values(environment.read(POLL_LOG), "kept_count", "duplicate_count") == [
        (3, 1),
        (3, 1),
    ]
    assert values(environment.book(), "id", "region_id") == [
        ("1", 8),
        ("2", 8),
        ("3", 7),
    ]
    assert values(environment.history(), "min_sell") == [11, 12]

    def run_report(job_name, *columns):
        save_path = str(tmp_path / job_name)
        main(
            [
                "run",
                job_name,
                "--data",
                output,
                "--environment",
                "dev",
                "--save",
                save_path,
            ]
        )
        return values(spark.read.parquet(save_path), *columns)

    sides = run_report("side_stats", "region_id", "buy", "best_price")
    assert sides == [(7, True, 10), (8, False, 11), (8, True, 10)]
    candles = run_report("hourly_candles", "hour_start", "open_mid", "close_mid")
    assert (candles[0][1], candles[-1][2]) == (11, 10.5)

    main(["frame", "--time", "7", *environment_args])
    main(["vacuum", "--grace", "0", *environment_args])
    assert values(environment.reopened().history(), "min_sell") == [11, 11, 12]
    assert len(environment.parts_in_storage(HISTORY)) == 1

    main(["reset", *environment_args])
    assert environment.reopened().book().isEmpty()
