from __future__ import annotations

import pytest

from clicksieve.cli import main, parse_arguments
from clicksieve.queries.detection import burst_volume
from clicksieve.sinks.alerts import AlertLog, AlertStore
from clicksieve.sinks.snapshots import SnapshotTable
from tests.builders import T0, make_actions, as_file, make_df, rows


def test_cli_arguments_override_config_file(tmp_path):
    config = tmp_path / "job.conf"
    config.write_text(
        "topic = kafka://broker:9092/actions\ncheckpoint=/shared/job\n# a comment\nttl= 60\ntable = a"
    )
    args = parse_arguments(["detect", "--config", str(config), "--table", "b"])
    assert (args.topic, args.ttl, args.table, args.every) == (
        "kafka://broker:9092/actions",
        60,
        "b",
        None,
    )


@pytest.mark.parametrize(
    "text",
    ["topic = t\ncheckpoint = c", "topic = t\ncheckpoint = c\ntable = a\ntll = 5"],
)
def test_missing_and_unknown_options_are_rejected(tmp_path, text):
    (tmp_path / "job.conf").write_text(text)
    with pytest.raises(SystemExit):
        parse_arguments(["detect", "--config", f"{tmp_path}/job.conf"])


def test_end_to_end_from_log_files_to_alerts(spark, tmp_path, capsys):
    (tmp_path / "spool").mkdir()
    (tmp_path / "spool" / "log").write_text(
        as_file(
            make_actions("bot", "click", 31)
            + make_actions("clock", "view", 1, T0 + 999)
        )
    )

    def run_command(command: str, *options: str) -> None:
        main(
            [
                command,
                f"--topic={tmp_path}/topic",
                f"--checkpoint={tmp_path}/checkpoints/{command}",
                *options,
            ]
        )

    def read_rows(table_cls: type, name: str, *columns: str) -> list[tuple]:
        return rows(table_cls(spark, f"{tmp_path}/{name}").read(), *columns)

    run_command("relay", f"--spool={tmp_path}/spool")
    run_command(
        "detect",
        f"--table={tmp_path}/main",
        "--ttl=3600",
        "--delay=600",
        "--max-lead=5",
        "--echo",
    )
    run_command("three-rules", f"--table={tmp_path}/rules")
    run_command("ingest", f"--table={tmp_path}/landed", "--span=600")
    main(
        [
            "recover",
            f"--checkpoint={tmp_path}/checkpoints/ingest",
            f"--table={tmp_path}/landed",
        ]
    )
    AlertStore(spark, f"{tmp_path}/main").add(
        make_df(spark, "alert_writes", [("expired", T0, None, T0, 60)])
    )
    main(["compact", f"--table={tmp_path}/main"])
    main(["compact", f"--table={tmp_path}/rules", f"--output={tmp_path}/kept"])
    main(
        [
            "backfill",
            f"--topic={tmp_path}/topic",
            f"--table={tmp_path}/rebuilt",
            "--days=2025-03-08",
        ]
    )
    main(["export", f"--table={tmp_path}/main", f"--files={tmp_path}/text"])
    main(
        [
            "load-files",
            f"--files={tmp_path}/spool/_completed",
            f"--table={tmp_path}/actions",
        ]
    )
    assert rows(spark.read.json(f"{tmp_path}/text"), "ip", "datets_text") == [
        ("bot", "2025-03-08T00:00:00")
    ]
    assert spark.read.parquet(f"{tmp_path}/actions/outcome=accepted").count() == 32
    assert rows(spark.read.parquet(f"{tmp_path}/kept"), "ip", "reason") == [
        ("bot", "2")
    ]
    stdout = capsys.readouterr().out
    assert "bot|2025-03-08T00:00:00" in stdout
    assert stdout.count("superseded: ") == 2
    assert read_rows(AlertStore, "main", "ip", "datets", "ttl_seconds") == [
        ("bot", T0, 3600)
    ]
    assert read_rows(AlertLog, "rules", "ip", "reason", "ttl_seconds") == [
        ("bot", "2", 432_000)
    ]
    assert read_rows(SnapshotTable, "rebuilt") == [("bot", T0)]


def test_query_command_runs_builtin_query_by_name(spark, awkward_dir, tmp_path):
    main(
        ["query", "burst_volume", "--data", awkward_dir, "--output", f"{tmp_path}/out"]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(
        burst_volume(spark, awkward_dir)
    )
