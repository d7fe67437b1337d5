from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from terrace.functions.parsing import parse_strictly
from tests.support import collect_dicts, make_df, parse_utc

ACCEPTED = {
    "INT": {
        "2": 2,
        "+2": 2,
        "02": 2,
        "-7": -7,
        "2147483647": 2147483647,
        "0" * 30 + "1": 1,
    },
    "DOUBLE": {"12.5": 12.5, "12.5e0": 12.5, "-.5": -0.5, "+3.": 3.0, "1E3": 1000.0},
    "DECIMAL(6, 2)": {"12.5": Decimal("12.50")},
    "DATE": {"2024-02-29": date(2024, 2, 29)},
    "TIMESTAMP_NTZ": {"2025-01-31T08:00:00": datetime(2025, 1, 31, 8)},
    "TIMESTAMP": {
        "2025-01-31 08:00:00": parse_utc("2025-01-31 08:00"),
        "2025-01-31T08:00:00Z": parse_utc("2025-01-31 08:00"),
        "2025-01-31 08:00:00-02:00": parse_utc("2025-01-31 10:00"),
        "2025-03-09 02:30:00": parse_utc("2025-03-09 02:30"),
    },
}

REJECTED = {
    "INT": ["2.0", "two", "2147483648", "２", "1e3", " 2", "2\n", "+", ""],
    "DOUBLE": [
        "12,5",
        "$3",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1e",
        "NULL",
    ],
    "DECIMAL(6, 2)": ["123456", "NaN"],
    "DATE": ["2025-02-29", "2025", "2025-1-1"],
    "TIMESTAMP_NTZ": ["2025-01-31T08:00:00Z"],
    "TIMESTAMP": [
        "2025/01/31 08:00:00",
        "2025-02-30 08:00:00",
        "2025-01-31 24:00:00",
        "2025-01-31 08:00:60",
        "2025-01-31 08:00:00.5",
        "0000-01-01 00:00:00",
        "2025-01-31",
        "now",
    ],
}


@pytest.mark.parametrize("kind", ACCEPTED)
def test_parses_only_well_formed_strings(spark, kind):
    expected = {**ACCEPTED[kind], **dict.fromkeys([*REJECTED[kind], None])}
    input_df = make_df(spark, "text STRING", [(text,) for text in expected])
    parsed_df = input_df.selectExpr(
        "text", f"{parse_strictly('text', DataType.fromDDL(kind))} AS value"
    )
    assert {row["text"]: row["value"] for row in collect_dicts(parsed_df)} == expected
