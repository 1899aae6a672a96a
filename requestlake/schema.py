"""Schemas and field groups for service request records."""

from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

KEY = "sr_number"
VERSION = "last_modified_date"

# The record fields as provided by the source. Their order also breaks ties between versions.
RECORD_FIELDS = (
    "sr_number",
    "sr_type",
    "sr_short_code",
    "owner_department",
    "status",
    "origin",
    "created_date",
    "last_modified_date",
    "closed_date",
    "street_address",
    "city",
    "state",
    "zip_code",
    "ward",
    "community_area",
    "police_district",
    "latitude",
    "longitude",
    "duplicate",
    "legacy_record",
    "parent_sr_number",
)

TIME_FIELDS = ("created_date", "last_modified_date", "closed_date")
AREA_FIELDS = ("zip_code", "ward", "community_area", "police_district")
COORDINATE_FIELDS = ("latitude", "longitude")
FLAG_FIELDS = ("duplicate", "legacy_record")
LABEL_FIELDS = ("sr_type", "owner_department", "status", "origin", "ward")

# A record counts as changed on a given day if either timestamp falls on that day.
CHANGE_FIELDS = ("created_date", "last_modified_date")

# Placeholder for missing area codes in silver.
UNKNOWN = "Unknown"

# Source status values for open and finished requests.
OPEN_STATUS = "Open"
FINISHED_STATUSES = ("Completed", "Canceled")

RECORD_SCHEMA = StructType(
    [
        StructField(name, BooleanType() if name in FLAG_FIELDS else StringType())
        for name in RECORD_FIELDS
    ]
)

ARCHIVE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("extract_date", DateType())])


def extend_schema(schema: StructType, other: StructType) -> StructType:
    """Return `schema` with new fields from `other` appended, matching names case-insensitively."""
    fields: dict[str, StructField] = {}
    for field in [*schema, *other]:
        fields.setdefault(field.name.lower(), field)
    return StructType(list(fields.values()))


def fields_through(last: str) -> tuple[str, ...]:
    """Return the record fields up to and including `last` or `VERSION`, whichever comes later.

    Version ties are broken field by field, so a later field never affects the value chosen for an
    earlier one. A job that needs nothing beyond `last` can safely prune the remaining columns.
    """
    return RECORD_FIELDS[
        : max(RECORD_FIELDS.index(last), RECORD_FIELDS.index(VERSION)) + 1
    ]
