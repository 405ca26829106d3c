"""Small test tables. All trips, zones, file names and notes are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

NAN = math.nan

_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
TRIPS_SCHEMA = pa.schema(
    {
        "trip_id": pa.int64(),
        "source_file": pa.string(),
        "vendor_code": pa.int32(),
        "pickup_ts": pa.timestamp("us"),
        "dropoff_ts": pa.timestamp("us"),
        "passenger_count": pa.int64(),
        "trip_distance": pa.float64(),
        "rate_code": pa.int64(),
        "store_and_fwd_flag": pa.string(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "payment_type": pa.int64(),
        **dict.fromkeys(_AMOUNT_COLUMNS, pa.float64()),
        "cordon_fee": pa.float64(),
        "dispatch_note": pa.string(),
    }
)
LEGACY_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "vendor_code": pa.int64(),
        "pickup_ts": pa.timestamp("us"),
        "dropoff_ts": pa.timestamp("us"),
        "store_and_fwd_flag": pa.string(),
        "rate_code": pa.float64(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "trip_distance": pa.float64(),
        "passenger_count": pa.float64(),
        **dict.fromkeys(_AMOUNT_COLUMNS, pa.float64()),
        "booking_fee": pa.float64(),
        "payment_type": pa.int32(),
    }
)
ZONES_SCHEMA = pa.schema(
    {
        "locationid": pa.int64(),
        **dict.fromkeys(["borough", "zone_name", "service_zone"], pa.string()),
    }
)
ZONE_LINES_SCHEMA = pa.schema({"line_no": pa.int64(), "line_text": pa.string()})
SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trips_incoming": TRIPS_SCHEMA,
    "trips_legacy": LEGACY_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_lines": ZONE_LINES_SCHEMA,
}

MONTHLY_FILES = tuple(f"yellow_tripdata_2025-{month:02}.parquet" for month in (2, 3, 4))
EDGE_CASE_FILE_NAMES = (
    "yellow é+%41 [x].parquet",
    "yellow.parquet",
    "Yellow.parquet",
    "old/yellow.parquet",
    "yellow.parquet/inner.parquet",
    "007",
)

EDGE_CASE_ZONES = [
    (1, "North", "Quay", "Core"),
    (1, "North", "Quay", "Core"),
    (2, "north ", None, "N/A"),
    (3, "N/A", 'The "Lanes", Upper', "Outer"),
    (3, None, "Écluse", None),
    (4, "", "Fields", "Outer"),
    (8, "Unused", "Marsh", "Outer"),
    (None, "Unknown", "Unnumbered", "N/A"),
]

# A synthetic lookup CSV, deliberately malformed from the fifth line onward.
EDGE_CASE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '0001,"North","Quay",Core',
    ' +1 ,,"The ""Lanes"", Upper",""',
    '"2", north ,back\\slash,N/A',
    "",
    '"LocationID","Borough","Zone","service_zone"',
    '3,"North","Unclosed',
    "3,North,Three",
    "3,North,Five,Core,Extra",
    '3,No"rth,Quay,Core',
    "2.5,North,Quay,Core",
    "9223372036854775808,North,Quay,Core",
    "  ,North,Quay,Core",
]


def make_clean_trips(n: int, source_files=MONTHLY_FILES, seed: int = 0) -> list[dict]:
    """Generate valid trips with fares of $5 + $3 per mile (+/- $1) and pickups skewed to zone 1."""
    rng = random.Random(seed)
    trips = []
    for i in range(n):
        distance = round(rng.expovariate(1 / 5) + 0.1, 1)
        pickup = datetime(2025, 2, 26) + timedelta(seconds=rng.uniform(0, 12 * 86400))
        trips.append(
            dict.fromkeys(_AMOUNT_COLUMNS, 0.5)
            | {
                "trip_id": seed * 1_000_000 + 3 * i,
                "source_file": source_files[i % len(source_files)],
                "vendor_code": 1,
                "pickup_ts": pickup,
                "dropoff_ts": pickup + timedelta(minutes=10),
                "passenger_count": rng.choice([1, 1, 2, 3]),
                "trip_distance": distance,
                "rate_code": 1,
                "store_and_fwd_flag": "N",
                "pulocationid": rng.choice([1, 1, 1, 2, 3, 4, 5]),
                "dolocationid": rng.randint(1, 6),
                "payment_type": rng.choice([1, 2]),
                "fare_amount": round(5 + 3 * distance + rng.uniform(-1, 1), 2),
                "tip_amount": rng.choice([0.0, 2.0]),
            }
        )
    return trips


def make_edge_case_trips(
    n: int, source_files, seed: int = 0, **overrides
) -> list[dict]:
    """Trips with nulls, NaN, edge values, resent records, and one ride in a third of all rows."""
    edge_values = {
        "pickup_ts": [None, datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2031, 6, 1)],
        "passenger_count": [None, 0, -1, 9],
        "trip_distance": [None, NAN, 0.0, -1.5, 480.25],
        "pulocationid": [None, 0, 999],
        "dolocationid": [None, 999],
        "payment_type": [None, 0],
        "fare_amount": [None, NAN, 0.0, -12.0, 15.0, 40.0, 0.1 + 0.2],
        "tip_amount": [None, NAN, -0.0],
        "airport_fee": [None, NAN],
        "dispatch_note": [
            "",
            " ",
            "NULL",
            "N/A",
            '"a", b\\',
            "two\r\nlines\n",
            "荷物 🚕",
        ],
    } | overrides
    rng = random.Random(seed)
    trips = make_clean_trips(n, source_files, seed)
    for i, trip in enumerate(trips[1:], start=1):
        ingest_metadata = {name: trip[name] for name in ("trip_id", "source_file")}
        if rng.random() < 0.4:
            trip.update(trips[0 if rng.random() < 0.85 else i - 1] | ingest_metadata)
        else:
            trip.update(
                {k: rng.choice(v) for k, v in edge_values.items() if rng.random() < 0.1}
            )
    rng.shuffle(trips)
    return trips


def make_edge_case_tables() -> dict[str, list[dict]]:
    cast_edge_values = [NAN, 1.5, 1e20, math.inf, 2.0**63, -(2.0**63), None]
    incoming_files = [
        MONTHLY_FILES[1],
        EDGE_CASE_FILE_NAMES[0],
        "yellow_new.parquet",
        "",
    ]
    legacy_files = [
        "yellow_2024.parquet",
        "green.parquet",
        "yellow_2024.parquet.tmp",
        MONTHLY_FILES[0],
    ]
    return {
        "trips": make_edge_case_trips(
            900,
            (*MONTHLY_FILES, "yellow_tripdata_2026-01.parquet", *EDGE_CASE_FILE_NAMES),
        ),
        "trips_incoming": make_edge_case_trips(120, incoming_files, seed=1),
        "trips_legacy": make_edge_case_trips(
            400,
            legacy_files,
            seed=2,
            rate_code=cast_edge_values,
            passenger_count=[NAN, 1.5, -1.0, None],
        ),
        "zones": [dict(zip(ZONES_SCHEMA.names, zone)) for zone in EDGE_CASE_ZONES],
        "zone_lines": [
            {"line_no": 7 + 2 * n, "line_text": text}
            for n, text in enumerate(EDGE_CASE_LINES)
        ],
    }


def write_parquet(
    path: Path, rows: list[dict], schema: pa.Schema = TRIPS_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def df_from_rows(spark, rows: list[dict], schema: pa.Schema = TRIPS_SCHEMA):
    ntz_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), ntz_schema)


def df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))
