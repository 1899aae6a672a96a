"""Manage the landing folder, which holds extracts until they are loaded.

Upstream systems deliver top-level files named `requests_<kind>_<day>....json`. This library's own
extracts can be far too large for one task to write, so they are folders named
`requests_<kind>_<day>.pages` with one file per page. Every file is one JSON array of records.
"""

import re
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    unix_millis,
)
from pyspark.sql.types import StructType

from requestlake.schema import RECORD_FIELDS, RECORD_SCHEMA
from requestlake.sources.bodies import infer_schema, parse_records, explode_records
from requestlake.sources.files import list_files, read_bodies
from requestlake.storage.location import Location, TaskLocation, for_each_file

DAILY = "daily"
BACKFILL = "backfill"

# Approximate input size limit per micro-batch. Remaining files go into later micro-batches.
BATCH_BYTES = 64 * 2**30

STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # Always accept late files. By default a stream ignores files a week older than the newest.
    "maxFileAge": "36500d",
}

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def extract_name(kind: str, day: date) -> str:
    return f"requests_{kind}_{day.isoformat()}.pages"


def is_extract(file_path: Column, kind: str) -> Column:
    """Return whether a landing folder path is an extract of this kind, or one of its pages."""
    return file_path.rlike(rf"^{_extract_file_pattern(kind)}\z")


class LandingFolder:
    """The `landing` folder under `root`, and the sibling folders that its files are moved to.

    Loaded daily files go to `archive`, merged backfills to `backfills`, malformed files to
    `quarantine` and replaced extracts to `superseded`. These are outside the landing folder, and a
    scan for one kind of extract skips unrelated folders, so a load lists only pending files.
    """

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self.folder = root / "landing"
        self.folder.make_folder()

    def land_pages(self, pages: DataFrame, names: Iterable[str]) -> list[Location]:
        """Write rows of `extract` name and page `body`, and return the non-empty extracts.

        Each extract is staged and then renamed into place, so a load never sees a partial extract.
        Once all pages are written, every pending extract listed in `names` is superseded, even if
        this run produced no pages for it.
        """
        writer = pages.select("extract", "body").write.partitionBy("extract")
        with (self.root / "drafts").temporary_folder("extract") as staging_folder:
            writer.option("maxRecordsPerFile", 1).text((staging_folder / "pages").path)
            landed = []
            for name in names:
                extract, staged_extract = (
                    self.folder / name,
                    staging_folder / "pages" / f"extract={name}",
                )
                self.shelve(extract, "superseded")
                if staged_extract.exists():
                    staged_extract.move_to(extract)
                    landed.append(extract)
            return landed

    def shelve(self, extract: Location, destination: str) -> None:
        """Move an extract, if it exists, from the landing folder to the `destination` folder."""
        if extract.exists():
            extract.move_to(self.root / destination / uuid4().hex / extract.name)

    def restore(self, files: DataFrame) -> None:
        """Write rows of `file_path` and `body` back to the landing folder as files."""
        # Use binary: a Python string can take four times the body's size, plus a copy to encode it.
        content = make_valid_utf8("body").cast("binary").alias("body")
        repartitioned = files.select("file_path", content).repartition(
            self._task_count(), "file_path"
        )
        for_each_file(repartitioned, self.folder, _write_file)

    def read_extract(
        self, extract: Location, schema: StructType = RECORD_SCHEMA
    ) -> DataFrame:
        """Read the records of one extract returned by `land_pages`."""
        return parse_records(
            self.spark.read.text(extract.path, wholetext=True).toDF("body"), schema
        )

    def files(self, kind: str | None = None) -> DataFrame:
        """Return `file_path` and `body` for pending files of `kind`, or for all files if None.

        Large arrays span multiple rows. For smaller files, `restore` is the inverse operation.
        """
        return _scan_files(self.folder, kind).select("file_path", "body")

    def read_json(
        self, kind: str, schema: StructType | None = RECORD_SCHEMA
    ) -> DataFrame:
        """Read the records of the valid pending files of `kind`, with their `file_path`.

        If `schema` is None, it is inferred from the files. The files are not moved.
        """
        files = self.files(kind)
        return parse_records(files, infer_schema(files) if schema is None else schema)

    def read_landing(self) -> DataFrame:
        """Read the records of pending daily files, with the `extract_date` from each file name."""
        return self.read_json(DAILY).select(
            "file_path", _extract_date(), *RECORD_FIELDS
        )

    def read_archive(self, streaming: bool = False) -> DataFrame:
        """Reparse the archived JSON of all loaded daily files with `parse_dated_deliveries`."""
        return parse_dated_deliveries(self.archived_deliveries(streaming=streaming))

    def read_backfills(self, schema: StructType = RECORD_SCHEMA) -> DataFrame:
        """Read both merged and pending backfills with `parse_dated_deliveries`."""
        merged = _scan_files(self.root / "backfills", BACKFILL, shelved=True)
        return parse_dated_deliveries(
            explode_records(merged.union(_scan_files(self.folder, BACKFILL)), schema)
        )

    def deliveries(
        self, schema: StructType = RECORD_SCHEMA, streaming: bool = False
    ) -> DataFrame:
        """Read pending daily files as one row per `record`, plus one per file without records.

        Once persisted, the result is both the batch to load and an exact manifest of its files.
        """
        return explode_records(_scan_files(self.folder, DAILY, streaming), schema)

    def archived_deliveries(
        self, schema: StructType = RECORD_SCHEMA, streaming: bool = False
    ) -> DataFrame:
        """Read archived daily files in the same format as `deliveries`."""
        archive = self.root / "archive"
        archive.make_folder()
        return explode_records(
            _scan_files(archive, DAILY, streaming, shelved=True), schema
        )

    def file_away(self, deliveries: DataFrame, load_id: str) -> None:
        """Archive each file in the persisted `deliveries`, or quarantine it if it is malformed.

        Pages are moved individually, so exactly the merged ones are archived. Files that are
        missing or have changed since they were read are skipped. This makes the step safe to retry
        after a crash, and it never archives content that wasn't loaded.
        """
        files = (
            deliveries.filter("coalesce(index, 0) = 0")
            .select("file_path", "file_size", "file_time", "sound")
            .repartition(self._task_count(), "file_path")
            .distinct()
        )

        def move_if_unchanged(root: TaskLocation, file: Row) -> None:
            source = root / "landing" / file.file_path
            if source.stamp() == (file.file_size, file.file_time):
                destination = "archive" if file.sound else "quarantine"
                source.move_to(root / destination / load_id / file.file_path)

        for_each_file(files, self.root, move_if_unchanged)
        for extract in self.folder.children(f"requests_{DAILY}_*.pages"):
            if not extract.children("[!._]*"):
                extract.move_to(
                    self.root / "archive" / load_id / f".emptied-{uuid4().hex}"
                )

    def quarantine_zero_byte_files(self) -> None:
        """Quarantine zero-byte daily files, which streaming reads do not pick up."""
        empty_files = _list_extract_files(self.folder, DAILY).filter("file_size = 0")
        if not empty_files.isEmpty():
            files = empty_files.selectExpr(
                "*", "place AS file_path", "0 AS index", "false AS sound"
            )
            self.file_away(files, uuid4().hex)

    def _task_count(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def parse_deliveries(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records from `LandingFolder.deliveries`, flattened into columns."""
    return deliveries.filter("index IS NOT NULL").select(*extra_columns, "record.*")


def parse_dated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Like `parse_deliveries`, but add `extract_date` from the file name, else the arrival date."""
    arrival_date = expr("date_from_unix_date(int(file_time DIV 86400000))")
    extract_date = coalesce(_extract_date(), arrival_date).alias("extract_date")
    return deliveries.filter("index IS NOT NULL").select("record.*", extract_date)


def _extract_file_pattern(kind: str) -> str:
    return rf"requests_{kind}_[^/]*(\.json|\.pages/part-[^/]*)"


def _scan_files(
    folder: Location, kind: str | None, streaming: bool = False, shelved: bool = False
) -> DataFrame:
    """Read `file_path`, `body`, `file_size` and `file_time` for extracts of `kind`, or all files.

    With `shelved`, files are one folder deeper, as in the archive; `file_path` omits that folder.
    """
    prefix_pattern = "[^/]+/" * shelved
    if streaming:
        new_files = _stream_file_listing(
            folder, None if shelved else f"requests_{kind}_*"
        )
        listing = new_files.filter(
            col("place").rlike(rf"^{prefix_pattern}{_extract_file_pattern(kind)}\z")
        )
    else:
        listing = _list_extract_files(folder, kind, prefix_pattern)
    file_path = regexp_replace("place", f"^{prefix_pattern}", "").alias("file_path")
    return read_bodies(listing, folder).select(
        file_path, "body", "file_size", "file_time"
    )


def _list_extract_files(
    folder: Location, kind: str | None, prefix_pattern: str = ""
) -> DataFrame:
    """List files of `kind` under `prefix_pattern`, pruning folders that can't contain any."""
    file_pattern = prefix_pattern + _extract_file_pattern(kind) if kind else "(?s:.*)"
    folder_pattern = (
        rf"{prefix_pattern}(requests_{kind}_[^/]*\.pages/)?" if kind else file_pattern
    )

    def matches_path(path: str, is_file: bool) -> bool:
        return bool(
            re.fullmatch(file_pattern, path)
            if is_file
            else re.fullmatch(folder_pattern, f"{path}/")
        )

    return list_files(folder, matches_path)


def _stream_file_listing(folder: Location, entry_glob: str | None) -> DataFrame:
    """Stream a recursive listing of new files in `folder`, optionally narrowed by `entry_glob`."""
    options = STREAM_OPTIONS | {"maxBytesPerTrigger": BATCH_BYTES}
    reader = (
        folder.spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        .options(**options)
    )
    # Hadoop can't expand a glob if any entry's name contains a colon, so list the whole tree then.
    can_use_glob = entry_glob and not folder.children("*:*")
    base_path_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{folder.depth}}}/"
    return reader.load((folder / entry_glob if can_use_glob else folder).path).select(
        regexp_replace("path", base_path_pattern, "").alias("place"),
        col("length").alias("file_size"),
        unix_millis("modificationTime").alias("file_time"),
    )


def _extract_date() -> Column:
    date_str = regexp_extract(
        "file_path", r"^requests_[a-z]+_(?!0000)(\d{4}-\d\d-\d\d)", 1
    )
    return date_str.try_cast("date").alias("extract_date")


def _write_file(folder: TaskLocation, file: Row) -> None:
    if ".." in file.file_path.split("/"):
        raise ValueError(f"{file.file_path!r} lies outside the landing folder")
    (folder / file.file_path).write_bytes(file.body)
