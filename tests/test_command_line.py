"""End-to-end tests for the CLI workflows shown in the README."""

import json
import re
from pathlib import Path

import pytest

from roadbeat import cli
from roadbeat.catalog import get_all_jobs

TRAJECTORIES_CSV = """,name,dn,orig,dest,t,link,x,s,v
0,a,5,E,W,0,EW,0.0,,10.0
1,b,5,E,W,0,EW,9.0,,20.0
2,c,5,N,S,0,waiting_at_origin_node,0.0,,0.0
3,c,5,N,S,5,NS,0.0,,12.0
"""


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_publish_consume_ingest_and_report(command, tmp_path):
    csv_path = tmp_path / "run.csv"
    topic = tmp_path / "topic"
    stats = tmp_path / "stats"
    csv_path.write_text(TRAJECTORIES_CSV)
    command(
        "publish", csv_path, topic, "--format", "csv", "--start", "1/2/2024 8:00:00"
    )
    assert command("consume", topic).endswith("3 messages\n")
    for expected_count in (3, 0):
        output = command("consume", topic, "--progress", tmp_path / "progress")
        assert output.endswith(f"\n{expected_count} messages\n")
    preview = command(
        "ingest", topic, tmp_path / "raw", stats, tmp_path / "ingest", "--preview"
    )
    assert "01/02/2024 08:00:05" in preview
    assert json.loads(
        command("report", stats, "1/2/2024 0:00:00", "2/2/2024 0:00:00")
    ) == {
        "min_vcount_edge": {"link": "NS", "vcount": 1},
        "max_vspeed_edge": {"link": "EW", "vspeed": 15.0},
    }
    with pytest.raises(SystemExit, match="1"):
        command("report", stats, "1/3/2024 0:00:00", "2/3/2024 0:00:00")


def test_follow_shares_offsets_with_consume_and_compaction_preserves_report(
    command, tmp_path
):
    csv_path = tmp_path / "run.csv"
    topic = tmp_path / "topic"
    stats = tmp_path / "stats"
    csv_path.write_text(TRAJECTORIES_CSV)
    command(
        "publish", csv_path, topic, "--format", "csv", "--start", "1/2/2024 8:00:00"
    )
    assert "08:00:05" in command(
        "follow", topic, tmp_path / "progress", "--interval", 0
    )
    assert "\n0 messages\n" in command(
        "consume", topic, "--progress", tmp_path / "progress"
    )
    ingest_paths = tmp_path / "raw", stats, tmp_path / "ingest"
    command("ingest", topic, *ingest_paths, "--compact", 12, "--grace", 0)
    assert [folder.name for folder in tmp_path.glob("*/batch_id=*")] == [
        "batch_id=0-0"
    ] * 2
    report = command(
        "report", stats, "1/2/2024 0:00:00", "2/2/2024 0:00:00", "--as-text"
    )
    assert json.loads(report)["max_vspeed_edge"] == {"link": "EW", "vspeed": 15.0}


def test_missing_table_prints_single_line_error(command, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        command("run", "link_report", tmp_path)
    [error_line] = (
        line
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("roadbeat:")
    )
    assert "link_stats.parquet" in error_line


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == list(
        get_all_jobs()
    )


def test_job_accepts_parameters_as_cli_options(spark, command, small_data, tmp_path):
    command(
        "run",
        "link_delay_ranking",
        small_data,
        "--places",
        3,
        "--save",
        tmp_path / "ranking",
    )
    assert spark.read.parquet(f"{tmp_path}/ranking").count() == 3
