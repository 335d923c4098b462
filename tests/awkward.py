"""Small randomized test tables with ties, gaps, duplicates and invalid values.

All data is synthetic, including the deliberately corrupted JSON and the API key. Values come from
short lists and timestamps use coarse intervals, so boundary conditions are often hit exactly.
"""

import json
import math
import random
from datetime import timedelta, timezone
from decimal import Decimal

from tests.rows import (
    make_api_payload,
    make_archive_file,
    timestamp_at,
    make_observation,
    make_record,
    make_response,
    make_staged_row,
)

CITIES = ("Alta", "Alta ", "alta", "", "Bølge", "\U0001f327town", "￮town")
CONDITIONS = (
    "Rain",
    "Rain",
    "Drizzle",
    "Thunderstorm",
    "Clear",
    "Clouds",
    "rain",
    "",
    None,
)
INVALID_TIMESTAMPS = (None, "", "clock-unset", "2026-13-40T25:61:00", "12:00:00")
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
EXTREME_TEMPS = (60, 60.01, -90, -90.01, 9999.994, 9999.995)
WIND_SPEEDS = (0, 4.994, 4.995, 14.994, 14.995, 22)
# Latitude and longitude of a typical region, the antimeridian and both poles.
REGIONS = ((10.0, 20.0), (-16.0, 179.9), (89.8, 0.0), (-89.9, 100.0))


def tables(seed):
    rng = random.Random(seed)
    request_keys = ["Alta", "alta", "Old town, Alta", "Bølge", "gone", "unlisted"]
    return {
        "poll_locations": [
            {"request_key": key} for key in [*request_keys[:-1], "Alta", "never asked"]
        ],
        "api_responses": _generate_responses(rng, request_keys),
        "raw_files": _generate_archive_files(rng),
        "raw_observations": _generate_observations(rng),
        "staged_observations": _generate_staged_rows(rng),
        **_generate_corrupted_tables(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.04):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_staged_rows(rng):
    rows = []
    for city in CITIES:
        hours, temp, condition = -130.0, 20.0, "Rain"
        steps = (
            (0.25, 0.5, 1) if city == "Alta" else (0.5, 1, 1, 1, 1, 1, 2, 2, 3, 5, 6, 7)
        )
        last_hour = rng.choice((40, 100, 100))
        while (
            hours := hours + _maybe_edge_case(rng, rng.choice(steps), (24, 30), 0.004)
        ) < last_hour:
            temp = _maybe_edge_case(
                rng, temp, (-0.004, 1.005, -1.005, 10, 20, 20.01, 28, 30, 35.5), 0.25
            )
            condition = _maybe_edge_case(rng, condition, CONDITIONS, 0.3)
            polled_at = timestamp_at(
                hours, microseconds=_maybe_edge_case(rng, 0, (-1, 1), 0.1)
            )
            for copy_index in range(_maybe_edge_case(rng, 1, (2, 3), 0.12)):
                delay = _maybe_edge_case(rng, 0, (6, 48), 0.5 if copy_index else 0.03)
                rows.append(
                    _generate_staged_row(
                        rng, city, polled_at, temp, condition, hours + delay
                    )
                )
    invalid_row = make_staged_row(run_id="by hand: 1/2", temp_c=None)
    archive_overlap_rows = [
        make_staged_row("Filed", 1, weather_desc="as it says"),
        make_staged_row("Filed", 2, weather_desc="as it says", temp_c=21.0),
    ]
    return [*rows, *rng.sample(rows, 40), invalid_row, *archive_overlap_rows]


def _generate_staged_row(rng, city, polled_at, temp, condition, staged_hours):
    run_start = timestamp_at(min(staged_hours, 100) // 6 * 6)
    iso_timestamp = polled_at.isoformat(timespec=rng.choice(("auto", "microseconds")))
    return make_staged_row(
        _maybe_edge_case(
            rng, city, (None, None, None, "\U0001f327" * 100, "x" * 101), 0.008
        ),
        country=_maybe_edge_case(
            rng, None if city == "alta" else "XX", ("XY", None, "")
        ),
        temp_c=_maybe_edge_case(rng, temp, (*NON_FINITE_VALUES, *EXTREME_TEMPS), 0.03),
        feels_like=_maybe_edge_case(
            rng, round(temp + rng.uniform(-3, 3), 3), NON_FINITE_VALUES
        ),
        humidity=_maybe_edge_case(
            rng, rng.choice((0, 33, 80, 100, 100, 64, 71, None)), (-1, 101), 0.003
        ),
        pressure=_maybe_edge_case(
            rng, rng.randint(990, 1030), (None, None, 2**31 - 1, -(2**31)), 0.1
        ),
        wind_speed=_maybe_edge_case(
            rng, rng.choice(WIND_SPEEDS), (*NON_FINITE_VALUES, -0.0)
        ),
        wind_deg=rng.choice((None, -1, 0, 22, 23, 67, 68, 180, 337, 338, 360, 361)),
        weather_main=condition,
        weather_desc=rng.choice(("calm", "calm  ", "", None)),
        visibility=rng.choice((None, 100, 10_000)),
        extracted_at=_maybe_edge_case(rng, iso_timestamp, INVALID_TIMESTAMPS, 0.02),
        run_id=f"{run_start:%Y%m%d_%H%M}0{run_start.day % 10}",
        staged_at=run_start + timedelta(hours=_maybe_edge_case(rng, 3, (4,))),
    )


def _generate_observations(rng):
    rows = []
    for location_index in range(60):
        centre_lat, centre_lon = REGIONS[location_index % len(REGIONS)]
        spread = rng.choice((0, 0.02, 0.5, 0.5))
        lat = max(-90.0, min(90.0, centre_lat + rng.uniform(-spread, spread)))
        lon = centre_lon + rng.uniform(-spread, spread) * (
            300 if abs(centre_lat) > 80 else 1
        )
        for _ in range(14):
            hours = rng.randrange(40, 60) / 2
            event_epoch = int(
                timestamp_at(hours // 2 * 2).replace(tzinfo=timezone.utc).timestamp()
            )
            conditions = [
                {"main": rng.choice(CONDITIONS)}
                for _ in range(rng.choice((1, 1, 2, 3)))
            ]
            daylight_ranges = (
                (0, 0),
                (event_epoch, event_epoch + 1),
                (event_epoch - 1, event_epoch),
                (None, 0),
            )
            sun_times = dict(
                zip(("sunrise", "sunset"), rng.choice(daylight_ranges), strict=True)
            )
            edge_case_epochs = (
                None,
                -1,
                0,
                event_epoch - 10_800,
                event_epoch + 9000,
                2**62,
            )
            polled_at = timestamp_at(hours, microseconds=location_index % 2)
            row = make_observation(
                _maybe_edge_case(rng, f"Town {location_index % 50}", (None, *CITIES)),
                temp=_maybe_edge_case(
                    rng,
                    rng.choice((0.1, 1.005, 5.1, 10.1, 15.1, 20.3)),
                    NON_FINITE_VALUES,
                ),
                lat=_maybe_edge_case(rng, lat, (None, 91.0, lat * 0.999, math.nan)),
                lon=_maybe_edge_case(
                    rng, (lon + 180) % 360 - 180, (None, 180.0, -180.0, 181.0)
                ),
                weather=_maybe_edge_case(
                    rng, conditions, (None, [], [None], [None, *conditions])
                ),
                id=_maybe_edge_case(rng, location_index - 5, (None,)),
                dt=_maybe_edge_case(rng, event_epoch, edge_case_epochs, 0.2),
                timezone=_maybe_edge_case(
                    rng, 20_700 * (location_index % 3 - 1), (None, 86_400, -86_401)
                ),
                sys={"country": rng.choice(("XX", "XY", None))} | sun_times,
                _extracted_at=_maybe_edge_case(
                    rng, polled_at.isoformat(), INVALID_TIMESTAMPS
                ),
            )
            null_overrides = [{field: None} for field in ("main", "sys", "wind")]
            rows.append(row | _maybe_edge_case(rng, {}, null_overrides))
    return rows + rng.sample(rows, 40)


def _maybe_corrupt_record(rng, record, probability):
    main = record["main"]
    corruptions = [
        {"sys": None},
        {"sys": {}},
        {"weather": []},
        {"weather": {"main": "Rain", "description": "not in a list"}},
        {"wind": {"speed": 7}},
        {"name": None},
        {"name": 7},
        {"name": "x" * 101},
        {"visibility": "far"},
        {
            "rain": {"1h": 0.5, "deep": {"er": 1}},
            "alerts": [{"on": True}, 3],
            "Name": "other",
        },
        {"coord": [1, 2], "id": "one", "dt": 1.5, "clouds": {"all": 2**31}},
        {"main": main | {"temp": "n/a"}},
        {"main": main | {"temp": None}},
        {"main": main | {"temp": 10_000}},
        {"main": main | {"humidity": 50.0}},
        {"main": main | {"humidity": 101}},
    ]
    return record | _maybe_edge_case(rng, {}, corruptions, probability)


def _generate_archive_files(rng):
    def generate_element():
        record = make_record(
            rng.choice(CITIES), rng.randrange(90, 125), temp=rng.choice((1.005, 20, 30))
        )
        record["_extracted_at"] = _maybe_edge_case(
            rng, record["_extracted_at"], INVALID_TIMESTAMPS
        )
        non_objects = (None, 5, "text", [1], json.dumps(record))
        return _maybe_edge_case(
            rng, _maybe_corrupt_record(rng, record, 0.12), non_objects, 0.015
        )

    arrays = [
        [generate_element() for _ in range(rng.randint(1, 6))] for _ in range(120)
    ]
    json_docs = [json.dumps(array, indent=2) for array in arrays]
    non_array_docs = [json.dumps(make_record()), "null"]
    edge_case_docs = [
        json_docs[0][:-3],
        json_docs[1] + " trailing",
        "",
        " ",
        "[]",
        "[]",
        *non_array_docs,
    ]
    staged_overlap_doc = json.dumps([make_record("Filed", 1), make_record("Filed", 2)])
    file_names = [
        f"weather_{run_id}.json"
        for run_id in ("20260105_010000", "20260105_020000", "1")
    ]
    file_names.append("a b%.gz")
    return [
        make_archive_file(
            f"w{index}/{rng.choice(file_names)}", doc, landed=rng.randrange(110, 130)
        )
        for index, doc in enumerate(
            [
                *json_docs,
                *rng.sample(json_docs, 15),
                *edge_case_docs,
                staged_overlap_doc,
            ]
        )
    ]


def _generate_responses(rng, request_keys):
    url = "https://weather.invalid/current?appid=made-up-key"
    failures = [
        {"http_status": None, "error_text": f"Timeout: no answer from {url}"},
        {"http_status": None, "error_text": f"timeout in lower case from {url}"},
        {"http_status": None},
        *[{"http_status": status} for status in (399, 400, 429, 499, 500, 599, 600)],
        *[
            {"body": body}
            for body in (None, "", "<html>", '{"name": "cut', "[]", "{} {}")
        ],
    ]
    rows = []
    for hour in range(40):
        for key in [*request_keys, rng.choice(request_keys)]:
            valid_payload = make_api_payload(
                key.split(", ")[-1].title(), temp=rng.choice((1.005, 20, 30))
            )
            body = _maybe_corrupt_record(rng, valid_payload, 0.1)
            row = make_response(
                len(rows), key, hour, json.dumps(body, indent=rng.choice((None, 1)))
            )
            response_hour = hour + rng.choice((0, 0.5, 1))
            row["responded_at"] = timestamp_at(
                response_hour, microseconds=rng.choice((0, 10))
            )
            is_not_found = key == "gone" or hour == 7
            failure = (
                {"http_status": 404}
                if is_not_found
                else _maybe_edge_case(rng, {}, failures, 0.3)
            )
            rows.append(row | failure)
    return [*rows, make_response(len(rows), "unlisted", 50)]


def _generate_corrupted_tables(rng):
    """Generate one reading and one summary row per city and day, then corrupt both tables."""
    readings, summary = [], []
    for city in (*CITIES, None):
        for polled_at in (None, *(timestamp_at(24 * day) for day in range(7))):
            temp = Decimal(rng.randrange(-500, 500)) / 100
            base_row = {
                "id": len(summary),
                "city": city,
                "country": rng.choice(("XX", None)),
            }
            base_row["ingested_date"] = polled_at and polled_at.date()
            readings.append(
                base_row | {"extracted_at": polled_at, "temp_c": temp, "run_id": "2"}
            )
            measures = dict.fromkeys(("avg_temp_c", "max_temp_c", "min_temp_c"), temp)
            summary.append(base_row | measures | {"total_readings": 1})
    invalid_ids = [{"id": None}, {"id": 7}]
    duplicate_overrides = [
        *invalid_ids,
        {},
        {"id": 900},
        {"run_id": "1"},
        {"run_id": "3/"},
        {"country": "XY"},
    ]
    summary_overrides = [
        *invalid_ids,
        {"total_readings": 2},
        {"avg_temp_c": None},
        {"ingested_date": timestamp_at(-24).date()},
    ]
    readings += [
        row | rng.choice(duplicate_overrides) for row in rng.sample(readings, 25)
    ]
    return {
        "stored_readings": [
            row | _maybe_edge_case(rng, {}, invalid_ids, 0.15) for row in readings
        ],
        "stored_summary": [
            row | _maybe_edge_case(rng, {}, summary_overrides, 0.4)
            for row in summary + summary[:3]
        ],
    }
