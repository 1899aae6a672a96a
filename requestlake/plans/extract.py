"""Extract records from the source into the landing folder."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from requestlake.plans.lake import Lake
from requestlake.sources.bodies import parse_records
from requestlake.sources.paged import Extract, PagedSource, TableSource
from requestlake.storage.location import Location
from requestlake.storage.scratch import materialize
from requestlake.storage.tables import Table

log = logging.getLogger(__name__)


def extract_daily(
    lake: Lake, source: PagedSource, day: date, look_back_days: int = 0
) -> DataFrame:
    """Land the records created or last modified on `day`, and read them back.

    Nothing is written for a day with no records. Rerunning a day overwrites its pending extract.
    `look_back_days` re-extracts earlier days to capture late-arriving changes.
    """
    return land_extract(lake, source, Extract.daily(day, look_back_days))


def extract_days(
    lake: Lake, source: PagedSource, first: date, last: date
) -> list[Location]:
    """Land a daily extract for each non-empty day from `first` through `last`, in one job."""
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    return _land_extracts(lake, source, [Extract.daily(day) for day in days])


def land_extract(lake: Lake, source: PagedSource, extract: Extract) -> DataFrame:
    """Land one extract and read its records back from the landing folder."""
    locations = _land_extracts(lake, source, [extract])
    schema = lake.raw_table().schema
    if not locations:
        return Table(lake.spark, schema).read()
    return lake.landing.read_extract(locations[0], schema)


def land_json(lake: Lake, records: DataFrame, kind: str, day: date) -> DataFrame:
    """Land all `records` as the extract for `kind` and `day`, and read them back."""
    return land_extract(lake, TableSource(records), Extract.everything(kind, day))


def read_full_source(source: PagedSource) -> DataFrame:
    """Read all source records once and materialize them, since repeated reads may differ."""
    return materialize(
        parse_records(source.pages([Extract("everything")]).select("body"))
    )


def _land_extracts(
    lake: Lake, source: PagedSource, extracts: Sequence[Extract]
) -> list[Location]:
    names = [extract.name for extract in extracts]
    locations = (
        lake.landing.land_pages(source.pages(extracts), names) if extracts else []
    )
    log.info(
        "%d of %d extracts had records and were landed", len(locations), len(extracts)
    )
    return locations
