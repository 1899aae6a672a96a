"""Generate a small dataset that consists mostly of edge cases. All data is synthetic,
including the deliberately malformed dates, numbers and JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from requestlake.dataset import RESPONSE_COLUMNS, LANDING_COLUMNS
from requestlake.schema import (
    ARCHIVE_SCHEMA,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    extend_schema,
)

_VALID_TIMES = [
    "1500-03-01T00:00:00",
    "1969-12-31T23:59:59.999999",
    "2025-02-20T07:59:59.999",
    "2025-02-20T08:00:00.000",
    "2025-03-02T02:30:00.000",
    "2025-03-09T02:30:00.000",
    "2025-03-09T02:30:00.000001",
    "2025-04-27T00:00:00",
    "2025-04-30",
    "2025-04-30T00:00:00.000",
    " 2025-04-30 12:00:00 ",
    "2025-04-30T12:04:00",
    "2025-04-30T23:59:59.999999",
    "2025-05-01",
    "2025-05-20T23:59:59.9995",
    "  2025-05-20",
    "2025-05-21T00:00:00.000",
    "9999-12-31T23:59:59",
]
_INVALID_TIMES = [
    None,
    "",
    "N/A",
    "2025-02-30",
    "2025-04-30T24:00:00",
    "2025-05-20T10:00:00Z",
]
_TIMES = _VALID_TIMES * 2 + _INVALID_TIMES
_CODES = [None, "", "3", "03", "10", "7", "8", "Unknown", "unknown"]
_POINTS = [
    ("38.36", "-41.25"),
    ("38.36", "-41.25"),
    (" +3.83605e1 ", "-41.2505"),
    ("38.3621", "-41.25"),
    ("0", "-0"),
    ("0.0003", "179.9999"),
    ("-0.0003", "-180"),
    ("90", "10"),
    ("89.9995", "-170"),
    ("91", "1e300"),
    ("38,36", "-41.25"),
    ("NaN", "1e999"),
    (None, "-41.25"),
]
_FIELD_VALUES = {
    "sr_type": [
        None,
        "",
        "Hole",
        "Hole",
        "Hole",
        "hole ",
        'Lamp "A"',
        "Zürich",
        "～",
        "🚧",
    ],
    "owner_department": [None, "Roads", "Roads", "Parks & <Trees>"],
    "status": [None, "Open", "Open", "open", "Completed", "Canceled"],
    "origin": [None, "Phone", "Web"],
    "created_date": _TIMES,
    "last_modified_date": _TIMES,
    "closed_date": _TIMES + [None] * 30,
    "street_address": [
        None,
        "",
        "  ",
        "1 N ELM ST",
        " 1  n Elm st ",
        'É\n\t\\ "ward": 1.50 🚧',
    ],
    "zip_code": _CODES,
    "ward": _CODES,
    "duplicate": [None, True, False],
    "legacy_record": [None, True, False],
}
_KEYS = (
    [f"RQ-{i}" for i in range(250)]
    + ["RQ-7"] * 90
    + [None] * 20
    + ["", " RQ-1", "rq-1"] * 3
)
_MALFORMED_BODIES = [
    "",
    " \n",
    "[",
    '["a"]',
    "[{}, null]",
    "{}",
    "null",
    "[{}] x",
    "[{}][{}]",
    "[[]]",
]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    bronze = _generate_records(rng, 400)
    extract_dates = [date(2025, 4, day) for day in (1, 2, 3, 7, 20, 30)]
    archive = [
        row | {"extract_date": rng.choice(extract_dates)}
        for row in _generate_records(rng, 700) + bronze[:99]
    ]
    archive.append({"extract_date": date(2025, 5, 3)})
    return write_data(
        data_dir,
        portal_requests=_generate_records(rng, 200) + bronze[:200],
        bronze_requests=bronze,
        archived_records=archive,
        landing_files=_generate_files(rng),
        api_pages=_generate_responses(rng),
        live_records=[
            row | {"row_id": n * 10**10} for n, row in enumerate(bronze[:60])
        ],
        live_changes=[
            row
            | {"change_id": -n, "row_id": n % 45 * 2 * 10**10, "withdrawn": n % 4 == 0}
            for n, row in enumerate(bronze[60:160])
        ],
    )


def write_data(data_dir: Path, **tables: list[dict]) -> Path:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    schemas = {
        "portal_requests": RECORD_SCHEMA,
        "bronze_requests": RECORD_SCHEMA,
        "archived_records": ARCHIVE_SCHEMA,
        "landing_files": StructType.fromDDL(LANDING_COLUMNS),
        "api_pages": StructType.fromDDL(RESPONSE_COLUMNS),
        "live_records": extend_schema(StructType.fromDDL("row_id long"), RECORD_SCHEMA),
        "live_changes": extend_schema(
            StructType.fromDDL("change_id long, row_id long, withdrawn boolean"),
            RECORD_SCHEMA,
        ),
    }
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    records = []
    while len(records) < count:
        row = dict.fromkeys(RECORD_FIELDS) | {
            name: rng.choice(v) for name, v in _FIELD_VALUES.items()
        }
        row["sr_number"] = rng.choice(_KEYS)
        row["parent_sr_number"] = rng.choice(
            [None, rng.choice(_KEYS), rng.choice(_KEYS)]
        )
        row["latitude"], row["longitude"] = rng.choice(_POINTS)
        tied_row = row | {
            "ward": rng.choice(_CODES),
            "legacy_record": rng.choice([None, True, False]),
        }
        records += rng.choice([[row], [row], [row], [row, row], [row, tied_row]])
    return records[:count]


def _generate_body(rng: random.Random, records: list[dict]) -> str:
    schema_mismatches = [
        {},
        {},
        {"ward": 7},
        {"duplicate": "true"},
        {"legacy_record": 1},
        {"Ward": [{}]},
    ]
    sparse_records = [
        {name: v for name, v in row.items() if v is not None or rng.random() < 0.2}
        | rng.choice(schema_mismatches)
        for row in records
    ]
    return json.dumps(
        sparse_records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _generate_files(rng: random.Random) -> list[dict]:
    names = [
        *(f"requests_daily_2025-05-0{day}_1.json" for day in range(1, 7)),
        "requests_daily_2025-02-30_1.json",
        "requests_daily_.json",
        "requests_daily_2025-05-07 é+%20[a]{b}*#?.json",
        "requests_daily_2025-05-07T08:00.json",
        "requests_daily_2025-05-08_1.json.tmp",
        "requests_daily_2025-05-08_1.JSON",
        "Requests_daily_2025-05-08_2.json",
        "requests_daily_folder.json/part-0.json",
        "processed/requests_daily_2025-05-01_1.json",
        "day=1/requests_daily_2025-05-01_1.json",
        "requests_backfill_2025-01-01_1.json",
        "requests_backfill_2025-01-01_2.json",
    ]
    bodies = {name: _generate_body(rng, _generate_records(rng, 25)) for name in names}
    bodies["requests_daily_copy.json"] = bodies[names[0]]
    bodies["requests_daily_none.json"] = " [ ]\n"
    bodies["requests_daily_bare.json"] = "[{}]"
    bodies["requests_backfill_cut.json"] = bodies[names[1]][:-9]
    bodies |= {
        f"requests_daily_bad_{i}.json": body for i, body in enumerate(_MALFORMED_BODIES)
    }
    return [
        {
            "file_path": name,
            "body": body,
            "landed_at": datetime(2025, 5, rng.randint(5, 8)),
        }
        for name, body in bodies.items()
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    responses = []
    for pull_id in range(40):
        records = _generate_records(rng, rng.choice([0, 2, 3, 6, 7, 10]))
        for offset in range(0, len(records) + 4, 3):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3])):
                page = _generate_body(
                    rng, records[offset : offset + rng.choice([3] * 12 + [2, 4])]
                )
                failures = [
                    (None, None),
                    (429, page),
                    (200, rng.choice(_MALFORMED_BODIES)),
                ]
                status, body = rng.choice([(200, page)] * 15 + failures)
                responses.append(
                    {
                        "response_id": len(responses),
                        "pull_id": pull_id,
                        "extract_date": date(2025, 5, 11),
                        "page_offset": offset,
                        "page_limit": 3,
                        "fetched_at": datetime(2025, 5, 12)
                        + timedelta(seconds=len(responses)),
                        "http_status": status,
                        "body": body,
                    }
                )
    return responses
