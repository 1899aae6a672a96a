"""Apply a corpus operator to the tables of a corpus folder, and write its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from requestlake.llm import corpus, queries, warc
from requestlake.llm.fingerprints import compare_snapshots
from requestlake.llm.url_filter import filter_urls
from requestlake.session import start_session


def archive(spark: SparkSession, data: str, output: str) -> None:
    """Write all pages as an archive of WARC records in seekable Zstandard bundles."""
    warc.write_archive(corpus.pages(spark, data), output, datetime.now(UTC))


def restore(spark: SparkSession, archive: str, output: str) -> None:
    """Read the pages of an archive back into a table."""
    warc.read_pages(spark, archive).write.parquet(output)


def url_verdicts(spark: SparkSession, data: str, output: str) -> None:
    """Allow or block each page, by the folder's `url_rules` and `blocklist`."""
    lists = corpus.blocklist(spark, data), corpus.url_rules(spark, data)
    filter_urls(corpus.pages(spark, data), *lists).write.parquet(output)


def changed_paragraphs(spark: SparkSession, since: str, data: str, output: str) -> None:
    """The paragraphs that each document has lost and gained since an earlier corpus folder."""
    old = corpus.documents(spark, since)
    new = corpus.documents(spark, data)
    compare_snapshots(old, new).write.parquet(output)


_OPTIONS = {
    "archive": "a folder that the archive command wrote",
    "since": "the earlier corpus folder",
    "data": "the corpus folder",
    "output": "a new folder for the result",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m requestlake.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(described_by: Callable, job: Callable[..., None]) -> None:
        command = commands.add_parser(described_by.__name__, help=described_by.__doc__)
        _, *options = inspect.signature(job).parameters
        for option in options:
            command.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
        command.set_defaults(job=job)

    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            add(query, partial(_write_query, query))
    for job in (archive, restore, url_verdicts, changed_paragraphs):
        add(job, job)
    options = vars(parser.parse_args(argv))
    options.pop("job")(start_session(), **options)


def _write_query(query: Callable, spark: SparkSession, data: str, output: str) -> None:
    query(spark, data).write.parquet(output)


if __name__ == "__main__":
    main()
