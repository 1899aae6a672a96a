"""String normalization and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_number,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, trim leading and trailing spaces, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def format_thousands(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `12,345`."""
    return format_number(count, 0)


def ward_label(ward: Column | str) -> Column:
    """Format a ward label, e.g. `Ward 7`."""
    return concat(lit("Ward "), ward)


def long_date(day: Column | str) -> Column:
    """A date such as `April 30, 2025`."""
    return date_format(day, "MMMM dd, yyyy")


def display_labels(
    count: Column | str, ward: Column | str, day: Column | str
) -> Column:
    """Return a struct of report labels for a ward's daily count."""
    return struct(
        format_thousands(count).alias("count_text"),
        ward_label(ward).alias("ward_label"),
        long_date(day).alias("long_date"),
        date_format(day, "yyyy-MM-dd").alias("iso_date"),
    )
