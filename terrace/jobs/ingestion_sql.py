"""Independent DuckDB reference queries for the expected output of the ``ingestion`` jobs."""

from terrace.schemas import TRIP_SCHEMA

_CONVERSIONS = {
    "string": "{0}",
    "int": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INT) END",
    "double": """CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END""",
    "timestamp": r"""CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
        AND {0}[12:13] < '24' THEN TRY_CAST({0} || IF(length({0}) = 19, 'Z', '') AS TIMESTAMPTZ) END""",
}

_TEXT = {
    field.name: f"nullif(trim(source.{field.name}, ' '), '')" for field in TRIP_SCHEMA
}

_TYPED = {
    field.name: _CONVERSIONS[field.dataType.simpleString()].format(
        f"({_TEXT[field.name]})"
    )
    for field in TRIP_SCHEMA
}

STANDARDIZE_TRIP_TYPES_SQL = f"""
    SELECT record_id, {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _TYPED.items())}, received_at,
        {" + ".join(f"CAST({_TEXT[name]} IS NOT NULL AND {_TYPED[name]} IS NULL AS INT)" for name in _TEXT)}
        AS bad_values
    FROM text_trips AS source"""

APPEND_SCHEMA_EVOLUTION_SQL = """
    SELECT *, 1 AS load_number FROM raw_trips
    UNION ALL BY NAME SELECT *, 2 AS load_number FROM booked_trips
    UNION ALL BY NAME SELECT *, 3 AS load_number FROM trip_corrections"""
