"""Synthetic edge-case tables with many unusual values, and low cardinality to make ties and boundary cases common."""

import random
from datetime import datetime, timedelta

from tests.records import INF, NAN, make_line_records, shape, trip

_EVENINGS = [
    datetime(2022, 12, 31, 23) + timedelta(weeks=week)
    for week in (0, 1, 2, 4, 4, 4, 4, 4, 5, 9, 52, 53)
]
_EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23),
    datetime(
        2023, 3, 12, 1, 30
    ),  # 30 minutes before DST starts in the test session's time zone
    datetime(2023, 11, 5, 0, 45),  # Shortly before DST ends
    datetime(2071, 2, 28, 23),
]
_FILES = [
    "trips_2023-01.parquet",
    "trips_2023-02.parquet",
    "TRIPS_2023-02.parquet",
    "trips_2024-01.parquet",
    "fix 2023-13/2023-03 é=100%.parquet",
    "007",
]
_EDGE_CASE_VALUES = {
    "vendorid": [None, 4],
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None],
    "passenger_count": [None, 0, -1, 10],
    "trip_distance": [None, NAN, INF, 0.0, -0.0, -1.0, 1e-9, 500.0, 500.01],
    "ratecodeid": [None, 2, 99],
    "store_and_fwd_flag": [None, "", " y", "é"],
    "pulocationid": [None, 0, -3, 2**40],
    "dolocationid": [None, 0, 999],
    "payment_type": [None, 0, 3, 4, 5, 6, 7, -1],
    "fare_amount": [None, NAN, -INF, 0.0, 2.49, 2.5, 10.001, 10.004, 1000.0, 1000.01],
    "extra": [None, NAN, INF, 1.005, -0.005],
    "tip_amount": [None, -1.0, 0.0, 1e7],
    "total_amount": [None, NAN, 2.49, 2.5, 13.001, 13.005, 1500.0, 1500.01, -13.0],
}
_EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (None, 50.01),
    (10.01, NAN),
    (NAN, 50.01),
    (-INF, 50.01),
    (1e300, 3),
    (-180, 90),
]

_SHAPES = [
    shape(
        3,
        [(10, 50), (10.04, 50), (10.04, 50.04), (10.02, 50.01), (10, 50.04), (10, 50)],
    ),
    shape(
        2,
        [
            (10.03, 49.99),
            None,
            (10.05, 49.99),
            (None, 1.0),
            (10.05, 50.02),
            (10.03, 50.02),
        ],
    ),
    shape(
        2, [(-0.02, -0.01), (0.02, -0.01), (0.0, 0.03), (-0.02, -0.01)], polygon_no=2
    ),
    shape(5, [(10, 50), (10.01, 50.01)]),
    shape(6, []),
]

# A deliberately malformed lookup file.
_LOOKUP_LINES = make_line_records(
    "9,Looks,Like,Data",
    '1,"Harbour","Old Quay","Core"',
    "2,Harbour,Old Quay ,Core",
    '"004","Île Verte","Gate ""B"", North",""',
    "5,N/A,N/A,N/A",
    "10,First,Take,Core",
    "10,,Second,",
    "",
    '"LocationID","Borough","Zone","service_zone"',
    '3,"Cut off',
    '3,Bare "quote",x,y',
    '3,"Text"after,x,y',
    "3,too,few",
    "3,one,field,too,many",
    " 3,padded,id,x",
    "-3,signed,id,x",
    "٣,other,digits,x",
    "1234567890123456789,long,id,x",
)


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table in a data folder."""
    rng = random.Random(7)
    trips = _add_duplicates(rng, [_record(rng) for _ in range(2_500)])
    trips += [
        trip("2024-01-07 03:00:00", payment_type=2, tip_amount=tip)
        for tip in (NAN, INF)
    ]
    recent_trips = [
        _record(rng) | {"passenger_count": rng.choice([1.0, 2.0, 1.5, NAN, INF, 1e19])}
        for _ in range(200)
    ]
    return {
        "trips": trips,
        "trips_legacy": [
            _record(rng)
            | _random_coordinates(rng, "pickup")
            | _random_coordinates(rng, "dropoff")
            for _ in range(2_000)
        ],
        "trips_recent": recent_trips,
        "trips_reissued": _make_revisions(rng, trips),
        "zone_shapes": _SHAPES,
        "zone_lookup_lines": _LOOKUP_LINES,
    }


def _record(rng: random.Random) -> dict:
    pickup_time = rng.choice(_EDGE_CASE_TIMES if rng.random() < 0.1 else _EVENINGS)
    pickup_time += timedelta(
        seconds=300 * rng.randrange(24)
        + rng.choice([0] * 8 + [6 * 3600, 0.25, 0.999999])
    )
    record = trip(
        pickup_time,
        rng.choice(
            [300, 300, 600, 600, 900, 1234.5, 3600] * 3
            + [-5, 0, 59, 59.5, 60, 86_400, 86_400.5, 86_401]
        ),
        vendorid=rng.choice([1, 2]),
        passenger_count=rng.choice([1, 1, 1, 2, 4, 5, 8, 9]),
        trip_distance=rng.choice([0.5, 1.5, 2.25, 8.3337, 8.334, 16.67]),
        pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
        dolocationid=rng.choice([1, 2, 2, 2, 3, 4, 7]),
        payment_type=rng.choice([1, 1, 2]),
        fare_amount=rng.choice([8.0, 10.0, 10.0, 10.0, 40.0]),
        tip_amount=rng.choice([0.0, 0.41, 1.9996, 2.0, 5.0]),
        total_amount=rng.choice([9.5, 13.0, 13.0, 13.0, 52.25]),
        source_file=rng.choice(_FILES),
    )
    overrides = {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }
    return record | overrides


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Add duplicates, corrections, reversals, and one heavily repeated record to create data skew."""
    duplicates = [
        record | {"source_file": rng.choice(_FILES)}
        for record in rng.choices(records, k=200)
    ]
    corrections = [
        record | {"tip_amount": 9.0, "total_amount": 20.0}
        for record in rng.choices(records, k=50)
    ]
    charges = [record for record in records + duplicates if record["total_amount"]]
    reversals = [
        record | {"total_amount": -record["total_amount"]}
        for record in rng.choices(charges, k=400)
    ]
    all_records = (
        records
        + duplicates
        + corrections
        + reversals
        + [trip("2023-01-28 23:55:00")] * 1_500
    )
    rng.shuffle(all_records)
    return all_records


def _random_coordinates(rng: random.Random, prefix: str) -> dict:
    point = (10 + rng.uniform(-0.005, 0.055), 50 + rng.uniform(-0.015, 0.045))
    if rng.random() < 0.1:
        point = rng.choice(_EDGE_CASE_POINTS)
    return {f"{prefix}_longitude": point[0], f"{prefix}_latitude": point[1]}


def _make_revisions(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Build two non-consecutive revisions of one file, a revision with no valid trips, and a new file."""
    revised_records = []
    for revision in (1, 3):
        retained_records = [
            record
            for record in trips
            if record["source_file"] == _FILES[1] and rng.random() < 0.9
        ]
        new_records = [_record(rng) | {"source_file": _FILES[1]} for _ in range(20)]
        revised_records += [
            record | {"revision": revision} for record in retained_records + new_records
        ]
    revised_records.append(trip(source_file=_FILES[4], revision=1, passenger_count=0))
    revised_records.append(trip("2024-05-02 10:00:00", revision=2))
    return revised_records
