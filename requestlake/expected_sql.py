"""Reference DuckDB SQL for validating query results independently of Spark.

Each statement is stored in the `sql` directory next to its query and reads the tables of a data
directory as views. The statements favour clarity over performance. A `$name` placeholder expands
to one of the fragments below or, if none matches, to the statement of that name as a subquery.
"""

from pathlib import Path
from string import Template

from requestlake.schema import FLAG_FIELDS, RECORD_FIELDS, VERSION

_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_timestamp_sql(column: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND trim({column}) >= '0001'"
        f" THEN try_cast(trim({column}) AS TIMESTAMP) END"
    )


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value_sql = f"try_cast(trim({column}) AS DOUBLE)"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND isfinite({value_sql})"
    return f"CASE WHEN {is_valid} THEN {value_sql} END"


def _json_field_sql(name: str) -> str:
    value_sql = f"(record ->> '{name}')"
    if name in FLAG_FIELDS:
        return f"CASE {value_sql} WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return f"{value_sql} AS {name}"


_FRAGMENTS = {
    "fields": ", ".join(RECORD_FIELDS),
    "newest_first": ", ".join(
        f"{name} DESC NULLS LAST" for name in (VERSION, *RECORD_FIELDS)
    ),
    "created_at": _parse_timestamp_sql("created_date"),
    "modified_at": _parse_timestamp_sql("last_modified_date"),
    "closed_at": _parse_timestamp_sql("closed_date"),
    "lat": _parse_number_sql("latitude"),
    "lon": _parse_number_sql("longitude"),
    "silver_columns": """
        sr_number, sr_type, sr_short_code, owner_department, status, origin,
        $created_at AS created_date, $modified_at AS last_modified_date, $closed_at AS closed_date,
        street_address, city, state,
        coalesce(zip_code, 'Unknown') AS zip_code,
        coalesce(ward, 'Unknown') AS ward,
        coalesce(community_area, 'Unknown') AS community_area,
        coalesce(police_district, 'Unknown') AS police_district,
        $lat AS latitude, $lon AS longitude, $lat IS NULL OR $lon IS NULL AS is_missing_location,
        duplicate, legacy_record
    """,
    "days_to_close": "date_diff('day', created_date::DATE, closed_date::DATE)",
    "address": "regexp_replace(trim(lower(street_address), ' '), ' +', ' ', 'g')",
    "body_records": """
        CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL
             WHEN json_type(body) != 'ARRAY' THEN NULL
             WHEN NOT list_has_all(['OBJECT'], json_type(body, '$$[*]')) THEN NULL
             ELSE json_extract(body, '$$[*]')
        END
    """,
    "record_fields": ", ".join(map(_json_field_sql, RECORD_FIELDS)),
}


def has_expected_sql(name: str) -> bool:
    return name in _FILES


def expected_sql(name: str) -> str:
    """Return the fully expanded SQL for the query or shared relation `name`."""
    return _expand_template(_FILES[name].read_text(encoding="utf-8"))


def _expand_template(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {
            name: (
                _expand_template(_FRAGMENTS[name])
                if name in _FRAGMENTS
                else f"({expected_sql(name)})"
            )
            for name in template.get_identifiers()
        }
    )
