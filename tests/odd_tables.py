"""Small input tables consisting mostly of edge cases. All places, names and malformed lines are synthetic test data."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
DEGREES_PER_METRE = 1 / 111_195

_HOTEL_FIELDS = [
    ("id", pa.int64()),
    *((name, pa.string()) for name in ("name", "country", "city", "address")),
    ("latitude", pa.float32()),
    ("longitude", pa.float32()),
]
_READING_FIELDS = [
    *((name, pa.float64()) for name in ("lat", "lng", "avg_tmpr_f", "avg_tmpr_c")),
    *((name, pa.int32()) for name in ("year", "month", "day")),
]
_GEOMETRY_TYPE = pa.struct([("lat", pa.float64()), ("lng", pa.float64())])
_RESULT_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("confidence", pa.int32()),
        ("geometry", _GEOMETRY_TYPE),
    ]
)
SCHEMAS = {
    "hotels": _HOTEL_FIELDS,
    "hotel_lines": [
        ("line_id", pa.int64()),
        ("file_name", pa.string()),
        ("raw_line", pa.string()),
    ],
    "hotel_changes": [
        ("change_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        ("is_deleted", pa.bool_()),
        *_HOTEL_FIELDS,
    ],
    "weather": _READING_FIELDS,
    "weather_feed": [
        ("message_id", pa.int64()),
        ("sent_at", pa.timestamp("us")),
        *_READING_FIELDS,
    ],
    "geocoder_responses": [
        ("address_query", pa.string()),
        ("status", pa.int32()),
        ("latency_ms", pa.int32()),
        ("results", pa.list_(_RESULT_TYPE)),
    ],
    "gazetteer": [
        ("address_query", pa.string()),
        ("lat", pa.float64()),
        ("lng", pa.float64()),
    ],
    "countries": [("country_code", pa.string()), ("country_name", pa.string())],
}

# Baseline temperature in Celsius for each (lat, lng) site.
SITES = {
    (50.0, 10.0): 0,
    (50.01, 10.01): 0,
    (50.02, 10.02): 1,
    (50.03, 10.03): -1,
    (50.2, 10.0): -2,
    (50.2, 10.4): -2,
    (-17.0, 179.99): -3,
    (-17.0, -179.99): -3,
    (-17.05, 180.0): -3,
    (89.99, 20.0): -30,
    (90.0, -160.0): -30,
    (0.0, 0.0): 30,
    (-1e-20, -1e-20): 30,
    (45.0, 11.25): 10,
}
NEW_SITE = (-33.0, 151.0)


def write(output_dir: Path, **overrides: list[tuple]) -> None:
    tables = {
        "hotels": hotels(),
        "hotel_lines": hotel_lines(),
        "hotel_changes": hotel_changes(),
        "weather": weather(),
        "weather_feed": weather_feed(),
        "geocoder_responses": geocoder_responses(),
        "gazetteer": gazetteer(),
        "countries": [("QA", "Quarland"), ("QB", "Côte Bleue")],
    }
    for name, rows in (tables | overrides).items():
        schema = pa.schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_reading(site: tuple, celsius: float | None, date: tuple) -> tuple:
    return (
        *site,
        None if celsius is None else round((1.8 * celsius + 32) * 16, 0) / 16,
        celsius,
        *date,
    )


def _date_parts(date: dt.date) -> tuple:
    return date.year, date.month, date.day


def weather() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for site_index, (site, baseline) in enumerate(SITES.items()):
        for offset in range(34):
            in_outage = (site_index == 4 and 5 <= offset < 12) or (
                site_index == 5 and 5 <= offset < 13
            )
            if in_outage or rng.random() < 0.05:
                continue
            celsius = (
                7.5
                if site_index == 13 and offset < 9
                else baseline + rng.randint(-48, 48) / 16
            )
            spike = 20 if (site_index, offset) in {(1, 3), (11, 25)} else 0
            rows.append(
                _make_reading(
                    site,
                    celsius + spike,
                    _date_parts(dt.date(2023, 12, 20) + dt.timedelta(days=offset)),
                )
            )
    base_site, day = (50.0, 10.0), (2024, 1, 16)
    rows += [
        _make_reading(base_site, rng.randint(-16, 16) / 16, day) for _ in range(200)
    ]
    rows += [
        _make_reading(site, 5.0, day)
        for site in [
            (None, 10.0),
            (50.0, None),
            (NAN, 10.0),
            (90.5, 0.0),
            (0.0, -181.0),
        ]
    ]
    invalid_dates = [
        (2024, 2, 30),
        (2023, 2, 29),
        (2024, 1, 0),
        (2024, 13, 1),
        (0, 1, 1),
    ]
    invalid_dates += [(2024, None, 5), (None, None, None)]
    boundary_dates = [(2024, 2, 29), (2024, 2, 14), (2024, 2, 15), (999, 1, 1)]
    rows += [
        _make_reading(base_site, 5.0, date)
        for date in [*invalid_dates, *boundary_dates]
    ]
    temperatures = [
        (None, None),
        (None, 4.0),
        (40.0, None),
        (NAN, 4.0),
        (40.0, NAN),
        (-999.0, -999.0),
        (4.0, 39.25),
    ]
    temperatures += [
        (140.0, 60.0),
        (-130.0, -90.0),
        (51.0, 10.0),
        (51.0625, 10.0),
        (math.inf, 60.0625),
    ]
    rows += [(50.2, 10.0, *pair, 2024, 1, 2 + i) for i, pair in enumerate(temperatures)]
    rows += [
        _make_reading((-0.0, 0.0), 31.0, day),
        _make_reading((20.0, 20.0), None, (None, None, None)),
    ]
    return rows + rows[:20]


def weather_feed() -> list[tuple]:
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 8, 2, 30)
    hour = dt.timedelta(hours=1)
    messages = []
    for site, baseline in [*SITES.items(), (NEW_SITE, 20)]:
        for offset in range(4):
            if rng.random() < 0.8:
                sent_at = start + 24 * offset * hour + rng.choice([0, 0, 1, 13]) * hour
                date = _date_parts(sent_at.date() - dt.timedelta(days=1))
                messages.append(
                    (
                        sent_at,
                        *_make_reading(
                            site, baseline + rng.randint(-48, 48) / 16, date
                        ),
                    )
                )
    base_site = (50.0, 10.0)
    sparse_site = (10.0, 10.0)
    thaw_site = (45.0, 11.25)
    heartbeat_times = [
        start + 36 * hour * n + dt.timedelta(microseconds=n // 2) for n in range(3)
    ]
    messages += [
        (sent_at, *_make_reading(sparse_site, 1.0, (2024, 3, 7)))
        for sent_at in heartbeat_times
    ]
    messages += [
        (start, *_make_reading(base_site, celsius, (2024, 1, 16)))
        for celsius in (3.0, None, NAN, 4.0)
    ]
    out_of_order_dates = [(3, 1), (2, 29), (3, 6), (3, 5), (3, 11), (2, 30)]
    messages += [
        (start, *_make_reading(base_site, 2.0, (2024, *date)))
        for date in out_of_order_dates
    ]
    messages += [(start, *_make_reading(base_site, 2.0, (None, None, None)))]
    messages += [(start + 80 * hour, *_make_reading((None, 1.0), 2.0, (2024, 3, 9)))]
    near_freezing_readings = [(1, 0.0), (2, -1.0), (2, 5.0), (3, -1.0)]
    messages += [
        (start, *_make_reading(thaw_site, celsius, (2024, 3, day)))
        for day, celsius in near_freezing_readings
    ]
    rows = [(1_000 - i, *message) for i, message in enumerate(messages)]
    rows += rng.choices(rows, k=25)
    rng.shuffle(rows)
    return rows


def hotels() -> list[tuple]:
    rows = [
        (
            100 + n,
            f"Mill Inn {n * 37}",
            "QA",
            "Oro",
            f"{n} Mill St, Oro",
            50 + n * 70 * DEGREES_PER_METRE,
            10.0,
        )
        for n in range(12)
    ]
    rows += [
        (200 + n, "Twin Lodge", "qa", "Oro", None, 50.021, 10.021) for n in range(6)
    ]
    name_variants = [
        "Hôtel Lume",
        "hôtel  lume",
        "Hotel Lume",
        "Hotel Lum",
        "Hotel Ulme",
        "Hotel Lumo",
    ]
    rows += [
        (300 - n, name, "QB", "Ys", "Ys", -17.0, 179.998 + n * 0.0015 - 360 * (n > 1))
        for n, name in enumerate(name_variants)
    ]
    rows += [
        (400 + n, "Pole Hut", "QB", " ", None, 89.9999, n * 60.0 - 150)
        for n in range(5)
    ]
    rows += [
        (406, "Pole Camp", None, "Thule", None, 90.0, 0.0),
        (1, "Edge", "QA", "Oro", "Oro", 44.999999, 11.25),
        (2, "Swapped", "QA", "Oro", "2 Oroweg Oro", 10.0, 50.0),
        (3, "No weather", "ZZ", "Far", "", *NEW_SITE),
        (4, "Two cells off", "QA ", "", "4 Way", 50.6, 10.0),
        (5, "Origin", "Quarland", None, None, 0.0, -0.0),
        (6, "Not a number", "QA", "Oro", None, NAN, 10.0),
        (7, "Out of range", "QA", "Oro", None, 91.0, 10.0),
        (8, "Undated weather", "", "Sand", None, 20.0, 20.0),
        (9, "Here", "QA", "Oro", None, 50.2, 10.0),
        (9, "There", "QB", None, None, 50.2, 10.4),
        (9, None, "QB", None, None, None, None),
        (-10, " ", "QA", None, None, 50.0, 10.0),
        (None, "No id", "QA", "Oro", None, 50.0, 10.0),
        (None, "No id or position", "QA", "Oro", None, None, 10.0),
        (None, None, None, None, None, None, None),
        (20, "City level", "qa", "Oro", "1 Weg ORO", None, 10.0),
        (21, "Commas added", None, "Oro", "1 Oroweg Oro", 1.0, None),
        (22, "Not a pattern", "QB", "St. Ys", "1 StX Ys", NAN, None),
        (23, "No country", None, "Oro", None, None, None),
        (24, "Empty city", "QA", "", "1 Weg", None, None),
    ]
    rows += [
        (30 + n, "Lookup", "QA", "Oro", f"{case}, Oro", None, None)
        for n, case in enumerate(_GEOCODER_RESPONSES)
    ]
    rows += [(60, "Unknown", "QA", "Oro", "unknown, Oro", None, None)]
    rows += [(61, "Astral", "QA", "Oro", "𝒜 b, Oro", None, None)]
    return rows + [rows[0], rows[-3], rows[-3]]


def _make_geocoder_result(lat: float | None, lng: float | None) -> dict:
    return {
        "formatted": "Oro, Quarland",
        "confidence": 5,
        "geometry": {"lat": lat, "lng": lng},
    }


_GEOCODER_RESPONSES = {
    "just in time": (
        200,
        5000,
        [_make_geocoder_result(50.2, 10.4), _make_geocoder_result(1.0, 1.0)],
    ),
    "too slow": (200, 5001, [_make_geocoder_result(50.0, 10.0)]),
    "refused": (429, 10, [_make_geocoder_result(50.0, 10.0)]),
    "broken": (None, 10, None),
    "null list": (200, 10, None),
    "empty list": (200, 10, []),
    "null result": (200, 10, [None, _make_geocoder_result(50.0, 10.0)]),
    "no geometry": (
        200,
        10,
        [{"formatted": None, "confidence": None, "geometry": None}],
    ),
    "half geometry": (200, 10, [_make_geocoder_result(50.0, None)]),
    "out of range": (200, 10, [_make_geocoder_result(95.0, 10.0)]),
}


def geocoder_responses() -> list[tuple]:
    rows = [
        (f"{case}, Oro", *response) for case, response in _GEOCODER_RESPONSES.items()
    ]
    rows += [
        (
            f"{n} Mill St, Oro",
            200,
            10 * n,
            [_make_geocoder_result(50 + n * n / 500, 10.0)],
        )
        for n in range(9)
    ]
    address_queries = ["Oro, Quarland", "1 , Oro,weg , Oro,", "1 Weg", "Ys"]
    return rows + [
        (query, 200, 20, [_make_geocoder_result(50.001, 10.001)])
        for query in address_queries
    ]


def gazetteer() -> list[tuple]:
    return [
        ("Oro, Quarland", 50.0, 10.0),
        ("Oro, Quarland", 50.0, 10.0),
        ("Oro, Quarland", 99.0, 10.0),
        ("1 Weg", 1.0, 2.0),
        ("1 Weg", 1.0, 1.0),
        (" REFUSED,   oro ", 2.0, 2.0),
        ("refused; Oro", 3.0, 3.0),
        ("too slo, Oro", 4.0, 4.0),
        ("Too sloww, Oro", 5.0, 5.0),
        ("borken, Oro", 6.0, 6.0),
        ("St. Ys, Cote Bleue", 7.0, 7.0),
        ("a b, Oro", 8.0, 8.0),
        ("unknown, Oro", NAN, 1.0),
        ("", 9.0, 9.0),
        (None, 1.0, 1.0),
        ("null list, Oro", None, None),
    ]


def hotel_lines() -> list[tuple]:
    lines = [
        "Id,Name,Country,City,Address,Latitude,Longitude",
        "1,Plain,QA,Oro,1 Weg,50.0,10.0",
        "1,Plain,QA,Oro,1 Weg,50.0,10.0",
        '"2","All \\"quoted\\", too","QA","Oro","2 Weg, Oro","50.2","10.4"',
        '3,"",QA,Oro,,NA,N/A',
        '4,Decimal comma,QA,Oro,Oro,"50,2",10.4',
        "5,Short,QA",
        "6,Long,QA,Oro,6 Weg,50.0,10.0,surplus",
        "7,Trailing comma,QA,Oro,7 Weg,50.0,10.0,",
        "8,Loose comma,QA,Oro,8 Weg, Oro,50.0,10.0",
        "9.0,Not whole,QA,Oro,,50.0,10.0",
        "9223372036854775808,Too large,QA,Oro,,,",
        "-9223372036854775808, Padded ,QA,Oro,,44.999999,+11.25",
        "+10,Out of range,QA,Oro,,,180.001",
        "11,Rounds into range,QA,Oro,,90.000001,-160",
        "#12,Not a comment,QA,Oro,,50.0,10.0",
        "13,Садоми," + "x" * 5_000 + ",Oro,,.5,5.",
        ",,,,,,",
        "14,Very long,QA,Oro," + "y" * 30_000 + ",50.0,10.0",
        "\t",
        "",
        "   ",
    ]
    return [
        (line_id, f"hotels-{line_id // 8}.csv", line)
        for line_id, line in enumerate(lines)
    ]


def hotel_changes() -> list[tuple]:
    def timestamp(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
        return dt.datetime(2024, month, day, hour, minute)

    def make_upsert(
        hotel_id: int, lat: float | None, lng: float | None, address: str | None = None
    ) -> tuple:
        return False, hotel_id, "Changed", "QA", "Oro", address, lat, lng

    def make_delete(hotel_id: int) -> tuple:
        return True, hotel_id, *[None] * 6

    rows = [
        (9, timestamp(1, 10), *make_delete(100)),
        (2, timestamp(1, 5), *make_upsert(101, 50.2, 10.4)),
        (3, timestamp(1, 5), *make_upsert(101, 45.0, 11.25)),
        (20, timestamp(1, 3, 23, 59), *make_delete(102)),
        (19, timestamp(1, 8), *make_upsert(102, None, None, "just in time, Oro")),
        (5, timestamp(1, 1), *make_upsert(9, 0.0, 0.0)),
        (6, timestamp(1, 1), *make_delete(777)),
        (7, timestamp(1, 2), *make_upsert(778, 95.0, 10.0)),
        (11, timestamp(3, 8, 2, 30), *make_upsert(779, 50.0, 10.0)),
        (12, timestamp(3, 7, 2, 30), *make_upsert(779, 50.0, 10.0)),
        (13, timestamp(3, 9, 2, 30), *make_upsert(780, 50.0, 10.0)),
        (14, timestamp(3, 10, 2, 30), *make_upsert(780, 50.0, None, "refused, Oro")),
        (15, timestamp(3, 9, 12), *make_upsert(781, *NEW_SITE)),
        (16, timestamp(3, 9, 12), *make_upsert(782, -40.0, -40.0)),
        (21, timestamp(1, 4), *make_delete(8)),
        (22, timestamp(1, 4), *make_delete(8)),
        (30, timestamp(1, 9), *make_upsert(100, 50.2, 10.0)),
    ]
    return rows + [rows[1], rows[0], rows[8]]
