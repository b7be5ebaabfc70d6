"""Small synthetic input tables with many ties, nulls, duplicates and boundary values.

Values are drawn from short lists to force key collisions. Timestamps cluster around midnight, a DST transition and
the cutoffs at which the named queries split their input. Payloads and archives are deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta

from stopclock import TRAIN
from stopclock.modes import Mode
from tests.support import create_zip

LOG_BASE_TIMES = [
    datetime(2024, 2, 10, 23),
    datetime(2024, 2, 26, 8),
    datetime(2024, 2, 28, 17),
    datetime(2024, 3, 1, 8),
    datetime(2024, 3, 4),
    datetime(2024, 3, 5, 8),
    datetime(2024, 3, 6, 17),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 12, 7),
]
LANDING_BASE_TIMES = [
    datetime(2024, 3, 12, 9),
    datetime(2024, 3, 12, 17),
    datetime(2024, 3, 13),
]

# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = ["Grand Interchange"] * 6 + [
    "Caf\u00e9",
    "Cafe\u0301",
    " mill",
    None,
    "\uff21",
    "\U0001f68c",
]
BUS_STOPS = ["1000"] * 5 + ["2", "2", "02", "3", "", None]
TRAIN_STOPS = ["30"] * 4 + ["31", "1000", None]
BUS_ROUTES = ["17"] * 12 + ["8", "018", "X9", "", None]
TRAIN_ROUTES = ["Red"] * 8 + ["P", "P", "Brn", "Blue", "red ", None]
FLAGS = [False] * 12 + [True, None]

EDGE_CASE_STOPS_CSV = (
    '\ufeff\r\nstop_name,"stop_id",stop_lat\r\n'
    '"Mill, ""Old""\r\nRoad",007,41.5\r\n\r\n'
    'back\\slash\\,"",  \n'
    '12" gauge,8,"\n"\n'
    '"""",\U0001f68c,\n'
    "short\n"
    "long,9,1,2"
)
TRIPS_CSV = "trip_id,route_id\nt,17\n"
STOP_TIMES_CSV = (
    "trip_id,stop_id,arrival_time\nt,007,25:10:00\nt,7,1:00:00\ngone,007,2:00:00\n"
)


def _corrupt_archive(content: bytes) -> bytes:
    return content[:45] + bytes([content[45] ^ 255]) + content[46:]


JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
ARCHIVES = [
    (
        5,
        "",
        JAN,
        create_zip(
            {
                "stops.txt": EDGE_CASE_STOPS_CSV,
                "trips.txt": TRIPS_CSV,
                "stop_times.txt": STOP_TIMES_CSV,
            }
        ),
    ),
    (
        4,
        "",
        FEB,
        create_zip(
            {
                "old/stops.txt": "stop_id\n1\n",
                "trips.txt": "route_id,trip_id,x\n17,t,\n",
            }
        ),
    ),
    (
        6,
        "",
        FEB,
        create_zip(
            {"trips.txt": TRIPS_CSV + "t,18\nu,17\n,19\n", "routes.txt": "route_id\n"}
        ),
    ),
    (3, "", MAR, _corrupt_archive(create_zip({"stops.txt": "stop_id\n" + "1\n" * 50}))),
    (2, "b", JAN, create_zip({"trips.txt": TRIPS_CSV, "calendar.txt": ""})),
    (1, "b", FEB, create_zip({"trips.txt": "trip_id\n"})),
    (7, "b", MAR, create_zip({"trips.txt": TRIPS_CSV})[:-9]),
    (8, "c", MAR, None),
]


def _generate_predictions(
    rng: random.Random, mode: Mode, base_times: list[datetime], num_visits: int
) -> list[dict]:
    rows = []
    for _ in range(num_visits):
        arrival = rng.choice(base_times) + timedelta(
            minutes=rng.choice([1, 1, 10, 30]) * rng.randint(-12, 12)
        )
        identity = _generate_identity_fields(rng, mode)
        for _ in range(rng.randint(1, 3)):
            arrival += timedelta(
                seconds=rng.choice([0, 0, 0, 59, 60, 120, -61, 1800, 3600, 3601])
            )
            predicted_at = arrival - timedelta(
                seconds=rng.choice(
                    [-60, -30, 0, 300, 300, 600, 660, 1500, 5400, 5430, 5460]
                )
            )
            collected_at = predicted_at + timedelta(
                seconds=rng.choice([0, 0, 0, 0.000001, 20.5, 600, 601, -300, 86400])
            )
            timestamps = {
                "predicted_arrival": arrival,
                "prediction_made_at": predicted_at,
                "collected_at": collected_at,
            }
            row = (
                identity
                | timestamps
                | {"is_delayed": rng.choice([False, False, True, True, None])}
            )
            if rng.random() < 0.2:
                row[rng.choice([*row, "collected_at", "collected_at"])] = None
            rows += [row] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.15:
                column = rng.choice(["route", mode.stop_name, mode.destination])
                rows.append(
                    row
                    | {
                        column: _generate_identity_fields(rng, mode)[column],
                        "is_delayed": rng.choice([False, None]),
                    }
                )
    rng.shuffle(rows)
    return rows


def _generate_identity_fields(rng: random.Random, mode: Mode) -> dict:
    common_fields = {
        mode.vehicle: rng.choice([*map(str, range(40)), "07", "", None]),
        mode.stop_name: rng.choice(NAMES),
    }
    if mode == TRAIN:
        return common_fields | {
            "route": rng.choice(TRAIN_ROUTES),
            "stop_id": rng.choice(TRAIN_STOPS),
            "station_id": rng.choice(["40"] * 5 + ["41", None]),
            "dest_name": rng.choice(["North"] * 6 + ["Loop", None]),
            "is_scheduled": rng.choice(FLAGS),
            "is_fault": rng.choice(FLAGS),
            "heading": rng.choice([0, 358, None]),
        }
    return common_fields | {
        "route": rng.choice(BUS_ROUTES),
        "stop_id": rng.choice(BUS_STOPS),
        "route_direction": rng.choice(["Northbound"] * 6 + ["Southbound", None]),
        "destination": rng.choice(["Terminal", None]),
        "prediction_type": rng.choice(["A"] * 12 + ["D", "a"]),
    }


def _generate_timetable(rng: random.Random) -> dict[str, list[tuple]]:
    stops = [
        ("1000", "Hub", None, "41.0", "-87.0", "0", None),
        ("2", "Near", None, "41.004", "-87.0", None, None),
        ("02", None, None, "41.001", "-87", "0", None),
        ("3", "Lost", None, "4.1e1", "-87.0", "0", None),
        ("40", "Station", None, "41.003", "-87.004", "1", None),
        ("30", "Platform", None, "41.003", "-87.004", "0", "40"),
        ("31", "Platform", None, None, "-87.004", "0", "40"),
        ("32", "Orphan", None, "91", "0", "0", "nowhere"),
    ]
    for i in range(70):
        base_lat, base_lon = rng.choice(
            [(41, -87), (0, 180), (90, rng.uniform(-180, 180))]
        )
        latitude = min(base_lat + rng.uniform(-0.01, 0.01), 90)
        longitude = (base_lon + rng.uniform(-0.01, 0.01) + 180) % 360 - 180
        location_type = rng.choice(["0", "0", "1", "2", None])
        stops.append(
            (
                f"s{i}",
                rng.choice(NAMES),
                None,
                f"{latitude:.5f}",
                f"{longitude:.5f}",
                location_type,
                None,
            )
        )

    trips, stop_times = [], []
    for i in range(160):
        route_id = rng.choice(["17", "17", "17", "Red", "Red", "gone", None])
        service_id = rng.choice(
            ["week", "week", "all", "extra", "reversed", "unknown", None]
        )
        trips.append(
            (
                f"t{i}",
                route_id,
                service_id,
                rng.choice(["0", "0", "1", None]),
                f"b{i % 9}",
                "North",
            )
        )
        seconds = (
            rng.choice([2, 7, 8, 17, 23, 26, 50]) * 3600 + rng.randint(-6, 6) * 300
        )
        sequence = 0
        for _ in range(rng.choice([0, 2, 4, 6])):
            seconds += rng.choice([0, 30, 60, 300, 600, -240])
            sequence += rng.choice([1, 1, 4, 0])
            time = f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
            time = rng.choice(
                [time] * 8 + [time.zfill(8), None, "8:60:00", f"{time}\n"]
            )
            stop_id = rng.choice(
                [
                    "1000",
                    "30",
                    "2",
                    rng.choice([None, "none"]),
                    *rng.sample([s[0] for s in stops], 4),
                ]
            )
            stop_sequence = rng.choice(
                [str(sequence)] * 9 + [f"00{sequence}", None, "1234567890"]
            )
            trip_id = rng.choice([f"t{i}"] * 30 + [None, "none"])
            stop_times += [(trip_id, time, time, stop_id, stop_sequence)] * rng.choice(
                [1] * 9 + [2]
            )
    return {
        "gtfs_stops": stops,
        "gtfs_trips": trips,
        "gtfs_stop_times": stop_times,
        "gtfs_routes": [("17",), ("Red",), ("idle",)],
        "gtfs_calendar": [
            ("week", *"1111100", "20240201", "20240331"),
            ("all", *"111111", "1", "20240304", "20240310"),
            ("reversed", *"1111111", "20240320", "20240301"),
            ("open", *"1111111", "20240301", "2024-06"),
        ],
        "gtfs_calendar_dates": [
            *[("extra", "20240305", "1")] * 2,
            ("extra", "20240230", "1"),
            ("extra", "20240309", "1"),
            ("week", "20240306", "1"),
            ("week", "20240306", "2"),
            ("week", "20240307", None),
            (None, "20240305", "2"),
        ],
    }
