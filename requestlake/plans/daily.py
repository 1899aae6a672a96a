"""The daily pipeline: extract, bronze, silver, gold and report, resumable after a failure."""

import json
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from requestlake.errors import StepFailedError
from requestlake.functions.dates import previous_day
from requestlake.functions.text import format_thousands
from requestlake.operators.quality import row_count
from requestlake.plans.bronze import load_bronze
from requestlake.plans.digest import DIGEST, publish_digest
from requestlake.plans.extract import extract_daily
from requestlake.plans.gold import build_gold, gold_inventory, refresh_gold
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.plans.silver import build_silver, update_silver
from requestlake.reports.gold import GOLD_TABLES
from requestlake.sources.paged import PagedSource

# A step processes one day and returns the row count of its output.
Step = Callable[[Lake, PagedSource, date], int]
Job = Callable[[Lake], object]


def _run_extract(
    lake: Lake, source: PagedSource, day: date, look_back_days: int = 0
) -> int:
    return extract_daily(lake, source, day, look_back_days).count()


def _run_bronze(lake: Lake, source: PagedSource, day: date) -> int:
    load_bronze(lake, load_id=f"run-{day.isoformat()}")
    return lake.bronze.read_table(REQUESTS).count()


def _run_silver(
    lake: Lake, source: PagedSource, day: date, job: Job = build_silver
) -> int:
    job(lake)
    return lake.silver.read_table(REQUESTS).count()


def _run_gold(lake: Lake, source: PagedSource, day: date, job: Job = build_gold) -> int:
    job(lake)
    tables = lake.gold.current().tables
    return reduce(
        DataFrame.union, (tables[name].read().select() for name in GOLD_TABLES)
    ).count()


def _run_digest(lake: Lake, source: PagedSource, day: date) -> int:
    return publish_digest(lake, day).count()


STEPS: Mapping[str, Step] = {
    "extract": _run_extract,
    "bronze": _run_bronze,
    "silver": _run_silver,
    "gold": _run_gold,
    "digest": _run_digest,
}

# Same output as `STEPS`, but cleans and aggregates only the day's batch instead of all requests.
INCREMENTAL_STEPS: Mapping[str, Step] = {
    **STEPS,
    "silver": partial(_run_silver, job=update_silver),
    "gold": partial(_run_gold, job=refresh_gold),
}


def with_look_back(steps: Mapping[str, Step], days: int) -> Mapping[str, Step]:
    """Return `steps` with an extract step that also covers the previous `days` days."""
    return {**steps, "extract": partial(_run_extract, look_back_days=days)}


def run_daily(
    lake: Lake, source: PagedSource, as_of: datetime, steps: Mapping[str, Step] = STEPS
) -> None:
    """Process the day before `as_of`. A failure skips the later steps and raises `StepFailedError`.

    Each step's outcome is recorded in the day's journal. Rerunning the same day resumes after the
    completed steps, so nothing is extracted, merged or reported twice.
    """
    day = previous_day(as_of)
    journal = RunJournal(lake, day)
    failure = None
    for name, step in steps.items():
        if failure:
            journal.record(name, "not_run")
        elif name in journal.finished:
            journal.record(name, "kept", journal.finished[name])
        else:
            try:
                journal.record(name, "done", step(lake, source, day))
            except Exception as error:
                journal.record(name, "failed", error=repr(error))
                failure = name, error
    if failure:
        name, error = failure
        raise StepFailedError(name) from error


class RunJournal:
    """Records a new attempt of a daily run, as one small JSON file per attempt and step."""

    def __init__(self, lake: Lake, day: date):
        self._folder = lake.journal(day)
        entries = [
            json.loads(file.read_text()) for file in self._folder.children("*.json")
        ]
        self._attempt = 1 + max((entry["attempt"] for entry in entries), default=0)
        finished = {
            entry["step"]: entry["output_rows"]
            for entry in entries
            if entry["outcome"] == "done"
        }
        # Start over if no rows were written; otherwise an empty extract would fail every retry.
        self.finished = finished if any(finished.values()) else {}

    def record(
        self, step: str, outcome: str, output_rows: int | None = None, **extra: str
    ) -> None:
        entry = dict(
            attempt=self._attempt, step=step, outcome=outcome, output_rows=output_rows
        )
        file = self._folder / f"attempt-{self._attempt:03d}-{step}.json"
        file.write_text(json.dumps(entry | extra))


def read_journal(lake: Lake, day: date) -> DataFrame:
    """Return each step's outcome per attempt for `day`: done, kept, failed or not_run."""
    schema = "attempt int, step string, outcome string, output_rows bigint"
    return lake.spark.read.schema(schema).json(lake.journal(day).path)


def run_summary(lake: Lake, day: date) -> DataFrame:
    """Return the report for `day`, plus a `tables` section with each live table's row count."""
    counts = gold_inventory(lake).select("table_name", "row_count")
    for name, layer in {"bronze": lake.bronze, "silver": lake.silver}.items():
        counts = counts.union(
            row_count(layer.read_table(REQUESTS)).select(lit(name), "row_count")
        )
    tables_section = counts.select(
        lit(day).alias("report_date"),
        lit("tables").alias("section"),
        col("table_name").alias("label"),
        col("row_count").alias("value"),
        format_thousands("row_count").alias("value_text"),
    )
    return (
        lake.report(day)
        .read_table(DIGEST)
        .unionByName(tables_section, allowMissingColumns=True)
    )
