"""Small input tables covering every edge case the jobs are expected to handle.

All values, including the corrupted ones, are synthetic.
"""

import math
import random

from lakemarts import schemas
from lakemarts.models.weather import CITY_STATION
from tests.support import (
    parse_timestamp,
    to_epoch_micros,
    make_weather_reading,
    trip,
    make_weather_line,
    write_parquet,
)

# Regular dates, both DST transitions, the Unix epoch boundary and a far-future date.
DAYS = [
    "2026-01-05",
    "2026-01-06",
    "2026-01-09",
    "2026-03-08",
    "2026-06-02",
    "2026-11-01",
]
OUTLIER_DAYS = ["1969-12-31", "1970-01-01", "2081-03-01"]
LOAD_TIMES = [
    "2026-01-10",
    "2026-03-01",
    "2026-03-08 02:30",
    "2026-05-01",
    "2026-07-01 04:00",
]
NUMBERS = [
    "0",
    "0.0",
    "-0.0",
    " 7 ",
    "+2.6",
    ".5",
    "1.2e1",
    "-12",
    "30",
    "55",
    "2.54",
    None,
]
NON_NUMBERS = [
    "NaN",
    "12d",
    "1f",
    "0.12s",
    "3,5",
    "71%",
    "1e999",
    "",
    "\t5",
    "Infinity",
    "0x10",
]
INTEGERS = ["1", " 2 ", "+3", "-4", "007", None]
NON_INTEGERS = ["1.0", "", "9223372036854775808", "1e3", "٣", "1\n", "n/a"]
STATIONS = [CITY_STATION.station_id] * 6 + [
    "usw00014732",
    "USW00014732 ",
    "OTHER",
    None,
]
URLS = [
    None,
    "",
    "example.com",
    "example.com?utm_source=",
    "example.com?next=/a/b?c",
    "android-app://com.example.app/",
    "https://example.com/a/#top",
    "http://example.com/r?to=https://example.org/x&xutm_source=a%20butm_source=c&d",
    "HTTP://EXAMPLE.COM/Line\nBreak?utm_source=x\ny",
]


def write_awkward_inputs(folder):
    rng = random.Random(7)
    tables = {
        "raw_trips": _random_raw_trips(rng),
        "raw_weather": [_random_reading(rng) for _ in range(400)],
        "landed_trips": [_random_landed_trip(rng, row_no) for row_no in range(1, 300)],
        "landed_weather": _random_landed_weather(rng),
        "legacy_trips": [_random_legacy_trip(rng) for _ in range(100)],
        "load_history": _random_load_history(rng),
        "taxi_zones": [
            (1, "North", "Twin", "EWR"),
            (2, "North", "Twin", "Yellow Zone"),
            (3, None, 'Café "Row", East ', "Boro Zone"),
            (4, "north", None, "N/A"),
            (5, "South", "Unused", None),
            (6, "", "", ""),
        ],
        "zone_centroids": [(1, 40.7, -74.0), (2, 40.8, -73.9), (3, None, -73.8)],
        "pages": [(page_id, url, "") for page_id, url in enumerate(URLS)],
    }
    for name, rows in tables.items():
        # Write each table as a directory of two part files, unlike the single-file samples.
        for part in (0, 1):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, schemas.INPUT_SCHEMAS[name], rows[part::2])


def write_empty_inputs(folder):
    for name, schema in schemas.INPUT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, [])


def _random_timestamp(rng, separator=" "):
    day = rng.choice(DAYS * 8 + OUTLIER_DAYS[:2])
    hour = rng.choice([1, 2, 3, 23])
    minute = rng.randrange(60)
    second = rng.randrange(60)
    return f"{day}{separator}{hour:02d}:{minute:02d}:{second:02d}"


def _random_raw_trips(rng):
    def random_amount():
        return rng.choice(
            [None, 0.0, -3.5, 5.0, 12.25, 99.99, 100.0, 21.799999237060547]
        )

    def random_fields():
        return {
            "loaded": rng.choice(LOAD_TIMES),
            "passenger_count": rng.choice([None, 0, 1, 1, 2]),
            "ratecodeid": rng.choice([None, 1, 6, 99]),
            "pulocationid": rng.choice([None, 1, 1, 2, 3, 4, 77]),
            "dolocationid": rng.choice([None, 1, 2, 3, 4, 5, 77]),
            "payment_type": rng.choice([None, 0, 1, 1, 2, 2, 6, 9]),
            "trip_distance": rng.choice([None, 0.0, -1.0, 2.5, 100.0, math.inf]),
            "fare_amount": rng.choice(
                [random_amount() for _ in range(60)] + [math.nan]
            ),
            "tip_amount": random_amount(),
            "total_amount": random_amount(),
            "cbd_congestion_fee": rng.choice([None] * 20 + [0.0]),
        }

    rows = [trip(f"{OUTLIER_DAYS[2]} 10:00", loaded="2026-04-01")]
    for _ in range(300):
        pickup = _random_timestamp(rng)
        vendor = rng.choice([None, 1, 2])
        minutes = rng.choice([-5, 0, 0.25, 1, 14.5, 61, 2000])
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows += [
                trip(pickup, minutes, vendorid=vendor, **random_fields())
            ] * rng.choice([1, 1, 2])
    return [*rows, trip(tpep_pickup_datetime=None), trip(tpep_dropoff_datetime=None)]


def _random_reading(rng):
    invalid_dates = [None, "2026-01-05", "2026-1-5T1:00:00", " 2026-01-05T01:00:00"]
    invalid_dates += ["2026-02-30T01:00:00", "2026-01-05T24:00:00"]
    dates = [_random_timestamp(rng, "T")] * 30 + ["2026-01-05T02:00:00", *invalid_dates]
    measures = (
        "temperature",
        "wind_speed",
        "wind_gust",
        "relative_humidity",
        "snow_depth",
    )
    date = rng.choice(dates)
    is_wet_day = date is not None and date[:10] in DAYS[::2]
    return make_weather_reading(
        date,
        rng.choice(LOAD_TIMES),
        station=rng.choice(STATIONS),
        station_name=rng.choice(["AIRPORT", "Airport", None]),
        precipitation=rng.choice([*NUMBERS, "T"] if is_wet_day else ["0", "t", None]),
        sky_condition=rng.choice([None, "", "  ", "\t", "CLR", "clr", "OVC"]),
        **{name: rng.choice(NUMBERS * 3 + NON_NUMBERS) for name in measures},
    )


def _random_landed_trip(rng, row_no):
    def random_raw_value(field):
        if field.dataType == schemas.STRING:
            return rng.choice(["Y", "", " ", "é", None] * 10 + ["NO", "N "])
        is_double = field.dataType == schemas.DOUBLE
        valid, invalid = (
            (NUMBERS, NON_NUMBERS) if is_double else (INTEGERS, NON_INTEGERS)
        )
        return rng.choice(invalid if rng.random() < 0.03 else valid)

    pickup = _random_timestamp(rng)
    pickups = [pickup, f" {pickup} ", str(to_epoch_micros(pickup))] * 9 + [
        pickup.replace(" ", "T"),
        "soon",
    ]
    return {field.name: random_raw_value(field) for field in schemas.TRIP_FIELDS} | {
        "file_name": f"trips/{int(math.sqrt(row_no))}.parquet",
        "row_no": row_no,
        "file_last_modified": parse_timestamp(rng.choice(LOAD_TIMES)),
        "tpep_pickup_datetime": rng.choice(pickups),
        "tpep_dropoff_datetime": str(
            to_epoch_micros(pickup) + rng.choice([0, 1, 600_000_000])
        ),
    }


def _random_landed_weather(rng):
    def random_line():
        fields = {
            name: _random_reading(rng).get(name) or "M"
            for name in schemas.WEATHER_FIELDS.names
        }
        station_names = [
            '"A | B"',
            '"say ""hi"""',
            'a "b',
            '"NULL"',
            '""',
            " M",
        ] * 3 + ['"open']
        fields["station_name"] = rng.choice(station_names)
        return make_weather_line(rng.choice([200] * 18 + [199, 201]), **fields)

    header = make_weather_line(station="STATION", date="DATE")
    files = {
        "mixed.psv": [header, "", header, " ", *(random_line() for _ in range(200))],
        "header_only.psv": [header],
        "commas.psv": ["a,b", "1,2"],
    }
    return [
        (file_name, line_no, parse_timestamp(rng.choice(LOAD_TIMES)), line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _random_legacy_trip(rng):
    counts = [None, 1.0, 0.5, 2.5, -2.5, -(2.0**62)] * 3 + [
        math.nan,
        -math.inf,
        2.0**63,
        1e30,
    ]
    return {
        "tpep_pickup_datetime": rng.choice(
            [None, parse_timestamp(_random_timestamp(rng))]
        ),
        "tpep_dropoff_datetime": parse_timestamp(f"{_random_timestamp(rng)}.000001"),
        "passenger_count": rng.choice(counts),
        "ratecodeid": rng.choice(counts),
        "store_and_fwd_flag": rng.choice([None, "", "Y", "Y", "Y "]),
        "payment_type": rng.choice([None, 1]),
        "total_amount": rng.choice([None, 8.5, math.nan]),
        "dispatch_note": rng.choice([None, "", "two\nlines"]),
    }


def _random_load_history(rng):
    timestamps = [
        *LOAD_TIMES,
        "2026-06-24 10:00",
        "2026-07-01 00:00",
        "2026-07-01 10:00:00.000001",
    ]
    return [
        (
            rng.choice(["raw_trips", "raw_weather", "RAW_TRIPS"]),
            f"file-{file_no}",
            rng.choice([None, parse_timestamp(rng.choice(timestamps))]),
            parse_timestamp(rng.choice(timestamps)),
            rng.choice(
                ["Loaded", "Loaded", "Partially loaded", "Load failed", "loaded"]
            ),
            rng.choice([None, 0, 5]),
            0,
        )
        for file_no in range(120)
    ]
