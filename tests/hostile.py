"""Copy the sample tables, injecting edge-case values and hot keys. All injected values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.support import read_rows, write_tables

EDGE_CASE_VALUES = {
    "string": [
        None,
        "",
        " ",
        "None",
        "NULL",
        'say "hi", twice',
        "two\r\nlines",
        "back\\slash\\",
        "北区 🙂",
        "\uffee",
    ],
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -2.675,
        1.005,
        70.4,
        123456.785,
    ],
    "int32": [None, 0, -1, 13, 1, 9999, 10000],
    "int64": [None, 0, -7, 2**40],
}
EDGE_CASE_PAYLOADS = [
    '{"station": "Velmor Cross", "passenger_count": 5} trailing',
    '{"station": 7, "passenger_count": true, "timestamp": "2025-03-04T24:00:00"}',
    ' {"station": ["x"], "passenger_count": 1.5e2, "timestamp": "2025-03-04T10:00:00.5"}\n',
    '{"Station": "upper", "price": "1", "psi": 80.5, "timestamp": "2025-03-04 10:00:00"}',
    '{"device": {"station": "nested"}, "region": "", "temperature_c": -0.05, "timestamp": "1969-12-31T23:59:59"}',
    "{}",
    '{"a": 1}, {"b": 2}',
    '"text"',
    "",
]
HOT_KEYS = {
    "resale_flats": {"town": "VELMOR QUAY", "flat_type": "2 BED"},
    "station_usage": {"station_code": "HOT1"},
    "school_enrollment": {"school_name": "Hot School"},
    "energy_usage": {"sector": "Hot Sector"},
}
_PRESERVED_COLUMNS = {"processed", "origin", "target_table", "url", "kind"}


def write_adversarial_copy(source_dir: str, output_dir: Path) -> str:
    rng, tables = random.Random(7), {}
    for table_name in INPUT_TABLE_SCHEMAS:
        rows = read_rows(source_dir, table_name)
        for field in pq.read_schema(f"{source_dir}/{table_name}.parquet"):
            edge_cases = (
                EDGE_CASE_PAYLOADS
                if field.name == "payload"
                else EDGE_CASE_VALUES.get(str(field.type))
            )
            for row in rows:
                if field.name.endswith("_id"):
                    row[field.name] = row[field.name] and (row[field.name] - 50) * (
                        2**40 + 1
                    )
                elif (
                    edge_cases
                    and field.name not in _PRESERVED_COLUMNS
                    and rng.random() < 0.06
                ):
                    row[field.name] = rng.choice(edge_cases)
        for row in rng.sample(rows, len(rows) // 3):
            row.update(HOT_KEYS.get(table_name, {}))
        tables[table_name] = rng.sample(rows, len(rows))
    return write_tables(output_dir, **tables)
