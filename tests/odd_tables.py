"""Small test tables of edge-case rows.

All data is synthetic, including the corrupted lines and payloads.
"""

import datetime
import gzip
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom import schemas
from tests.comparison import at

NAN, INF = math.nan, math.inf
REGIONS = ("Alder", "alder", "Alder ", "", None, "Café", "Café", "～", "\U00020bb7")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to Parquet using ``schemas.TABLE_SCHEMAS`` and return the directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _readings() -> list[tuple]:
    rng = random.Random(7)
    edge_values = (None, NAN, INF, -INF, 0.0, -3.5, 50.0, 100.0, 100.1, 140.0, -200.0)

    def sample_measures() -> tuple:
        typical_values = (rng.uniform(0, 160), rng.uniform(-5, 25), rng.uniform(20, 95))
        return tuple(
            rng.choice(edge_values) if rng.random() < 0.15 else round(v, 1)
            for v in typical_values
        )

    hourly_keys = [
        (at(rng.randrange(-20, 40)), region) for region in REGIONS for _ in range(30)
    ]
    dense_keys = [
        (at(microseconds=rng.randrange(180_000_000_000)), "Dense") for _ in range(260)
    ]
    rows = [
        *((*key, *sample_measures()) for key in hourly_keys + dense_keys),
        *((at(hour), "Stuck", 0.1, 7.7, None) for hour in range(45)),
        *(
            (at(hour), "Climb", 60.0 + hour, 4.0, 50.0 + hour % 3)
            for hour in range(-10, 110)
        ),
        (at(3), "Silent", None, NAN, None),
        (at(5), "Once", 999.9, 85.0, 255.0),
        (at(6), ' "quoted", with\na break ', 12.5, 1.0, 2.0),
        (datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999), "Edge", 10.0, 1.0, 1.0),
        (datetime.datetime(1970, 1, 1, 23, 59, 59, 999_998), "Edge", 20.0, 2.0, 1.0),
        (datetime.datetime(1970, 1, 1, 23, 59, 59, 999_999), "Edge", 60.0, 3.0, 1.0),
    ]
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _make_sensor_lines() -> list[tuple]:
    rng = random.Random(11)
    deliveries = {
        delivery_id: [
            f"{at(hour)},{region or ''},{metric},{rng.randrange(1600) / 10}"
            for hour in hours
            for region in REGIONS[2:6]
            for metric in schemas.METRIC_TO_COLUMN
            if rng.random() < 0.85
        ]
        for delivery_id, hours in (
            (2, range(12)),
            (7, range(9, 28)),
            (10, range(26, 33)),
        )
    }
    deliveries[2] += [
        "",
        " \t ",
        "timestamp,region,metric,value",
        "x" * 5000,
        "2024-03-01 03:00:00",
        "2024-03-01 03:00:00,Alder,PM2.5",
        "2024-02-30 03:00:00,Alder,PM2.5,1",
        "2024-03-01 24:00:00,Alder,PM2.5,1",
        " 2024-03-01 04:00:00\t,Alder,PM2.5, +1.25e2 ",
        "2024-03-01T13:00:00+09:00,Alder,PM2.5,125",
        "2024-03-01T04:00:00.250Z,Alder,PM2.5,12,5",
        "2024-03-01 05:00:00,Alder,pm2.5,7",
        "2024-03-01 05:00:00,Alder,,7",
        "2024-03-01 06:00:00,Alder,humidity,NaN",
        "2024-03-01 06:00:00,Alder,PM2.5,1e999",
        "2024-03-01 06:00:00,Alder,temperature,1d",
        "2024-03-01 11:00:00,Split,PM2.5,9000",
        "1970-01-01 00:00:00,Reset,PM2.5,1",
        "1970-01-01T00:00:00+01:00,Reset,humidity,2",
    ]
    deliveries[7] += [
        "2024-03-01 04:00:00,Alder,PM2.5,125.00",
        "2024-03-01 10:50:00,Border,PM2.5,1",
        "2024-03-01 10:50:01,Border,PM2.5,0",
        "2024-03-01 11:00:00,Split,humidity,40",
        "1970-01-01 00:00:00,Reset,temperature,3",
    ]
    deliveries[10] += [
        "2024-03-02 07:50:00,Border,PM2.5,3",
        "2024-03-02 07:50:01,Border,PM2.5,4",
    ]
    lines = [
        (delivery_id, line)
        for delivery_id, raw_lines in deliveries.items()
        for line in raw_lines
    ]
    return [
        (line_id, delivery_id, line_id // 60, line)
        for line_id, (delivery_id, line) in enumerate(lines)
    ]


def _make_station_lines() -> list[tuple]:
    header = "Date;Time;CO(GT);AUX;T;RH;;"
    valid_line = "01/03/2024;04.00.00;13,9;402;-1,5;53;;"
    exports = [
        (
            "Alder",
            header,
            valid_line,
            valid_line,
            header,
            ";;;;;;;",
            "",
            "01/03/2024;05.00",
            " 29/02/2024 ; 23.59.59 ; 0 ;x; 1,25 ;-200,5",
            "30/02/2024;04.00.00;1;1;1;1",
            "1/3/2024;04.00.00;1;1;1;1",
            "01/03/2024;06.00.00;-200;1;1;1",
            "01/03/2024;07.00.00;1;1;-200,0;1",
            "01/03/2024;08.00.00;1.5;1;1;1",
            "01/03/2024;09.00.00;1;-200;1;1",
        ),
        (" Café ", " RH ;T;T;Time;Date;CO(GT)", "50;1;2;04.00.00;01/03/2024;3,5"),
        ("Alder", "Date;Time;CO(GT);T;rh", "01/03/2024;04.00.00;1;2;3"),
        ("Alder, West", header, valid_line),
        ("", header, valid_line),
        ("Alder", header),
    ]
    rows = [
        (file_id, line_no, region, line)
        for file_id, (region, *lines) in enumerate(exports)
        for line_no, line in enumerate(lines, start=1)
    ]
    return [*rows, (99, 2, "Headless", valid_line)]


_HEADER = "timestamp,region,PM2_5,temperature,humidity\n"
_LINE = "2024-03-01T21:00:00.000Z,Alder,61.0,23.6,71.0"
_READING_FILES = [
    (
        1,
        True,
        f"{_HEADER}{_LINE}\n{_LINE}\n\n2024-03-02T00:30:00+01:00,, 1 ,NaN,text,extra",
    ),
    (2, True, _HEADER),
    (3, True, f"{_HEADER}yesterday,Alder,1,2,3\r\n2024-03-02 00:00:00, Alder\r\n"),
    (4, False, f"{_HEADER}{_LINE}\r\n{_LINE}"),
    (5, False, f"{_HEADER}{_LINE}\n{_LINE[:-3]}"),
    (6, False, ""),
    (7, False, _HEADER[:12]),
]

_MANIFEST = [
    ("Arvenia", "1", "2020", "2021"),
    ("Arvenia", "1", "2020", "2021"),
    ("arvenia", "1", " 2021 ", "2022"),
    (None, "10", "2021", "2021"),
    ("Borovia", "007", "0999", "999"),
    ("Borovia", "2", "2022", "2020"),
    ("Borovia", "2", "2021.0", "2021"),
    ("Borovia", "2", None, "2021"),
    ("Borovia", "2", "2021", "20210"),
    ("Borovia", "", "2021", "2021"),
    ("Borovia", None, "2021", "2021"),
]


def object_key(location_id: str, year: int, filename: str) -> str:
    return f"records/csv.gz/locationid={location_id}/year={year}/{filename}"


def packed(*lines: str) -> bytes:
    return gzip.compress("\n".join(("timestamp,region,metric,value", *lines)).encode())


VALID_PAYLOAD = packed(
    "2021-01-01T07:00:00+09:00,Café,PM2.5,120",
    "",
    "2020-12-31 22:00:00,Café,humidity,40",
)
_ARCHIVE = [
    (object_key("1", 2021, "a.csv.gz"), VALID_PAYLOAD),
    (object_key("1", 2021, "again/a.csv.gz"), VALID_PAYLOAD),
    (object_key("1", 2021, "a.csv.gz.sum"), VALID_PAYLOAD),
    (object_key("1", 2021, "cut.csv.gz"), VALID_PAYLOAD[:-4]),
    (
        object_key("1", 2022, "plain.csv.gz"),
        b"timestamp\n2022-01-01 00:00:00,Alder,PM2.5,1",
    ),
    (object_key("1", 2022, "empty.csv.gz"), b""),
    (object_key("10", 2021, "header.csv.gz"), packed()),
    (
        object_key("10", 2021, "b.csv.gz"),
        packed("never,,PM2.5,5", "2021-06-01 00:00:00,,PM2.5,8"),
    ),
    (object_key("100", 2021, "unwanted.csv.gz"), VALID_PAYLOAD),
    (object_key("2", 2021, "unwanted.csv.gz"), b"damaged, but nobody asks"),
]


def _make_forecasts(readings: list[tuple]) -> list[tuple]:
    rng = random.Random(13)
    predictions = (None, NAN, INF, 50.0, 100.0, 12.5, 77.7, 130.2, 48.1)
    return [
        *(
            (rng.randint(1, 3), *row[:2], rng.choice(predictions))
            for row in readings[:200] * 2
        ),
        (4, at(1), "Stuck", 0.3),
        (4, at(2), "Stuck", 0.1),
        (5, at(500), None, 20.0),
    ]


READINGS = _readings()
TABLES = {
    "readings": READINGS,
    "sensor_lines": _make_sensor_lines(),
    "station_lines": _make_station_lines(),
    "reading_files": _READING_FILES,
    "location_manifest": _MANIFEST,
    "archive_objects": _ARCHIVE,
    "forecasts": _make_forecasts(READINGS),
}
