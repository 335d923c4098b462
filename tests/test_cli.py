"""End-to-end CLI tests, from input files to output tables."""

import json
import os

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.cli import main
from skyledger.sinks.serving import READINGS
from skyledger.storage.folders import Location
from skyledger.storage.lease import sole_writer
from skyledger.streaming.readings import CurrentConditionsStream
from tests.compare import snapshot_file_stats, values
from tests.rows import (
    RUN_ID,
    make_api_payload,
    create_arrow_table,
    make_record,
    make_response,
    make_staged_row,
    write_tables,
)


@pytest.fixture(autouse=True)
def without_settings(monkeypatch):
    for name in [name for name in os.environ if name.startswith("SKYLEDGER_")]:
        monkeypatch.delenv(name)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / f"weather_{RUN_ID}.json").write_text(
        json.dumps([make_record("A")], indent=2)
    )
    return landing_dir


def skyledger(*args):
    return main([str(arg) for arg in args])


def collect_summary_cities(lake):
    return [city for (city,) in values(lake.tables.summary.read(), "city")]


def test_stages_run_individually_and_replay_restores_tables(lake, tmp_path, capsys):
    responses = [
        make_response(0, "A"),
        make_response(1, "B"),
        make_response(2, hour=1, body=make_api_payload(humidity=101)),
    ]
    write_tables(tmp_path, api_responses=responses)
    (tmp_path / "keys.txt").write_text("A\n\n")
    input_args = ["--locations", tmp_path / "keys.txt"]
    input_args += ["--responses", tmp_path / "api_responses.parquet"]

    assert skyledger("extract", lake.folder, *input_args) == 0
    assert [
        skyledger(stage, lake.folder) for stage in ("store", "transform", "load")
    ] == [0, 1, 0]
    assert skyledger("run", lake.folder, *input_args) == 0
    assert skyledger("preview", lake.folder) == 0
    assert '"city":"A"' in capsys.readouterr().out

    lake.tables.replace_summary(lake.tables.summary.read().limit(0))
    assert skyledger("verify", lake.folder) == 1
    assert skyledger("replay", lake.folder) == 0
    assert skyledger("verify", lake.folder) == 0
    assert collect_summary_cities(lake) == ["A"]


def test_backfills_from_compacted_store(lake, landing):
    assert skyledger("replay", lake.folder, "--compacted") == 1
    assert skyledger("compact", lake.folder, landing) == 0
    assert skyledger("backfill", lake.folder, "--compacted") == 0
    assert collect_summary_cities(lake) == ["A"]


def test_loads_staged_files_and_external_parquet(lake, landing):
    flat_table = create_arrow_table([make_staged_row("B")], schemas.FLAT_SCHEMA)
    pq.write_table(flat_table, landing / f"weather_{RUN_ID}.parquet")
    assert skyledger("stage-files", lake.folder, landing) == 0
    assert skyledger("load-staged", lake.folder) == 0
    assert skyledger("load-staged", lake.folder, "--staged", landing) == 0
    assert collect_summary_cities(lake) == ["A", "B"]


@pytest.mark.usefixtures("spark")
def test_mirrors_files(landing, tmp_path):
    assert skyledger("mirror", landing, tmp_path / "copy") == 0
    assert [path.name for path in snapshot_file_stats(tmp_path / "copy")] == [
        f"weather_{RUN_ID}.json"
    ]


def test_runs_query_by_name(spark, tmp_path):
    write_tables(tmp_path, staged_observations=[make_staged_row()])
    assert (
        skyledger("query", tmp_path, "daily_summary", "--output", tmp_path / "result")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "avg_temp_c") == [
        (20.0,)
    ]


def test_stream_persists_result_in_target_directory(spark, tmp_path):
    write_tables(
        tmp_path,
        staged_observations=[make_staged_row(temp_c=1.0), make_staged_row(hour=-1)],
    )
    for _ in range(2):
        assert (
            skyledger("stream", tmp_path, tmp_path / "out", "current_conditions") == 0
        )
    job = CurrentConditionsStream(
        Location(spark, str(tmp_path / "out" / "current_conditions"))
    )
    assert values(job.result(), "temp_c") == [(1.0,)]


def test_command_fails_when_writer_lease_is_held(lake, caplog):
    with sole_writer(lake.folder):
        assert skyledger("store", lake.folder) == 1
    assert "another job is writing" in caplog.text


@pytest.mark.parametrize(
    ("command", "variable"), [("run", "SERVICE_KEY"), ("export", "DB_URL")]
)
def test_reports_missing_environment_variable(lake, caplog, command, variable):
    assert skyledger(command, lake.folder) == 1
    assert f"set SKYLEDGER_{variable}" in caplog.text
