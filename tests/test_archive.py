"""Tests for archive writes, mirroring, staging and compaction. Corrupt files are synthetic."""

import hashlib
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.plans.compaction import compact_files
from skyledger.plans.extract import extract_runs
from skyledger.plans.lake import REJECTED_RECORD_SCHEMA
from skyledger.sources.staging import read_drifted_staging
from skyledger.storage.folders import Location
from tests.compare import snapshot_file_stats, values
from tests.rows import (
    RUN_ID,
    make_api_payload,
    make_archive_file,
    create_df,
    make_record,
    make_response,
)


def files(spark, *rows):
    return create_df(spark, rows, schemas.ARCHIVE_FILE_SCHEMA)


def extract(lake, *responses):
    locations_df = create_df(
        lake.spark, [{"request_key": "A"}], schemas.LOCATION_SCHEMA
    )
    return extract_runs(
        lake, create_df(lake.spark, responses, schemas.RESPONSE_SCHEMA), locations_df
    )


def test_archiving_changes_only_extraction_timestamp(lake):
    bodies = [
        " {\r\n} ",
        '{"rain": {"1h": 0.50}, "note": "a\\nb }", "sys": null, "name": "\U0001f327"}',
        '{"_extracted_at": "stale", "cod": 200}',
        '{"\\u005fextracted_at": "stale"}',
        '{"_extracted_at": null}',
    ]
    extract(
        lake, *[make_response(index, body=body) for index, body in enumerate(bodies)]
    )
    archived = [
        json.loads(payload) for (payload,) in values(lake.archive.read(), "payload")
    ]
    assert sorted(archived, key=lambda payload: payload["_extracted_at"]) == [
        json.loads(body) | {"_extracted_at": f"2026-01-01T00:00:0{index}"}
        for index, body in enumerate(bodies)
    ]


def test_replacing_stale_timestamp_preserves_other_fields_verbatim(lake):
    fields = ['"main":{"humidity":55.0, "_extracted_at":1e400}', r' "note":"},\"[" ']
    extract(
        lake,
        make_response(0, body=f'{{{fields[0]},"_extracted_at":[1,{{}}],{fields[1]}}}'),
    )
    timestamp_field = '"_extracted_at":"2026-01-01T00:00:00"'
    assert values(lake.archive.read(), "payload") == [
        ("{" + ",".join([*fields, timestamp_field]) + "}",)
    ]


def test_archived_run_is_never_overwritten(lake, tmp_path):
    run_dir = tmp_path / "lake" / "archive" / f"run_id={RUN_ID}"
    extract(lake, make_response(0))
    stats_before = snapshot_file_stats(run_dir)

    rerun_responses = [
        make_response(0, body=make_api_payload(temp=99)),
        make_response(1),
        make_response(2, hour=1, http_status=500),
    ]
    assert extract(lake, *rerun_responses) == [
        (RUN_ID, True, 1, str(run_dir)),
        ("20260101_010000", False, 0, "no_records"),
    ]
    assert snapshot_file_stats(run_dir) == stats_before
    assert list(lake.archive.runs()) == [RUN_ID]


def test_report_appends_new_rows_to_existing_batch_without_scanning_other_dates(
    spark, lake, tmp_path
):
    def add_rejected_records(batch, *indexes):
        rows = [
            {"batch": batch, "record_index": index, "reason": "name"}
            for index in indexes
        ]
        lake.rejected_records.add(
            create_df(spark, rows, REJECTED_RECORD_SCHEMA), "rejected records"
        )

    add_rejected_records("20250101_000000", 0)
    (old_file,) = (tmp_path / "lake" / "reports").rglob("*.parquet")
    content = old_file.read_bytes()
    old_file.write_bytes(b"unreadable on purpose")
    add_rejected_records(RUN_ID, 1)
    add_rejected_records(RUN_ID, 1, 2)
    old_file.write_bytes(content)
    assert values(lake.rejected_records.read(), "record_index") == [(0,), (1,), (2,)]


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, lake, tmp_path):
    hourly_files = [
        make_archive_file(f"{hour}.json", [make_record(hour=hour)], landed=hour)
        for hour in range(48)
    ]
    for _ in range(2):
        compact_files(
            lake,
            files(
                spark, *hourly_files, make_archive_file("cut.json", "[{")
            ).repartition(6),
        )
    assert lake.compacted.read().count() == 48
    assert len(list((tmp_path / "lake" / "compacted").rglob("*.parquet"))) == 2
    assert values(lake.refused_batches.read()) == [("cut.json", "unreadable_file")]


def test_reads_staged_files_with_schema_drift_as_one_table(spark, tmp_path):
    columns_by_file = {
        f"weather_{RUN_ID}.parquet": {"temp_c": [20], "wind_deg": [90]},
        "run_id=by hand%3A 2/part.parquet": {
            "temp_c": [1.5, 2.5],
            "wind_deg": [45.0, math.nan],
        },
        "run_id=mixed/a.parquet": {"temp_c": [4], "wind_deg": [1]},
        "run_id=mixed/b.parquet": {"temp_c": [4.5], "wind_deg": [2.0]},
        "elsewhere.parquet": {"temp_c": [3.5], "wind_deg": [None]},
    }
    for name, columns in columns_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)

    staged_df = read_drifted_staging(Location(spark, str(tmp_path)))
    assert staged_df.drop("run_id").schema == schemas.FLAT_SCHEMA
    assert values(staged_df, "temp_c", "wind_deg", "run_id") == [
        (1.5, 45, "by hand: 2"),
        (2.5, None, "by hand: 2"),
        (3.5, None, None),
        (4.0, 1, "mixed"),
        (4.5, 2, "mixed"),
        (20.0, 90, RUN_ID),
    ]
