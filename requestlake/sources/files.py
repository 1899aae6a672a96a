"""List JSON files and read files of any size as bodies of bounded size."""

import io
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from requestlake.operators.sizes import TASK_BYTES
from requestlake.session import create_literal_df
from requestlake.storage.location import Location, TaskLocation

LISTING_COLUMNS = "place string, file_size bigint, file_time bigint"

# Larger files are split into multiple arrays at record boundaries.
PAGE_BYTES = 8 * 2**20

# Approximate size of a task's output batches and of the chunks of large files. Kept small because
# the text is copied several times on its way to Spark, and workers retain their peak memory.
_OUTPUT_BATCH_BYTES = 2**19

# If no record ends within this many pages, treat the file as malformed and stop reading it.
_MAX_PAGES_PER_RECORD = 16

_ARRAY_START_PATTERN = re.compile(r"[ \t\n\r]*(?:(\[)[ \t\n\r]*(\])?)?")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_SEPARATOR_PATTERN = re.compile(r"[ \t\n\r]*([,\]])")


def list_files(folder: Location, path_filter: Callable[[str, bool], bool]) -> DataFrame:
    """Return a partitioned file listing with `place` (relative path), `file_size` and `file_time`.

    `path_filter` receives each entry's path relative to `folder` and whether it is a file.
    Subfolders that it rejects are never listed.
    """
    root = TaskLocation.of(folder.for_tasks())
    files = []
    pending_folders = [""]
    while pending_folders:
        parent = pending_folders.pop()
        selector = pyarrow.fs.FileSelector(
            f"{root.path}/{parent}", allow_not_found=True
        )
        for entry in root.fs.get_file_info(selector):
            relative_path = parent + entry.base_name
            if entry.base_name.startswith((".", "_")) or not path_filter(
                relative_path, entry.is_file
            ):
                continue
            if entry.is_file:
                files.append((relative_path, entry.size, entry.mtime_ns // 1_000_000))
            else:
                pending_folders.append(f"{relative_path}/")
    parallelism = folder.spark.sparkContext.defaultParallelism
    num_partitions = math.ceil(sum(size for _, size, _ in files) / TASK_BYTES)
    listing = create_literal_df(folder.spark, files, LISTING_COLUMNS)
    return (
        listing.repartition(num_partitions, "place")
        if num_partitions > parallelism
        else listing
    )


def read_bodies(listing: DataFrame, folder: Location) -> DataFrame:
    """Add each listed file's content as `body`, splitting large arrays across multiple rows.

    A large file is fully validated before any chunk is emitted, so it is never partially read.
    A malformed large file, or any file that isn't UTF-8, yields one row with a null body.
    """
    read_files = partial(
        _read_listed_files, uri=folder.for_tasks(), page_bytes=PAGE_BYTES
    )
    return listing.mapInArrow(read_files, f"{LISTING_COLUMNS}, body string")


def split_json_array(
    text: io.TextIOBase, page_chars: int, max_record_chars: int | None = None
) -> Iterator[str]:
    """Split a JSON array of objects into smaller arrays. Raise ValueError on any other content.

    A record may span pages, but must end within `max_record_chars`.
    """
    max_record_chars = max_record_chars or _MAX_PAGES_PER_RECORD * page_chars
    decoder = json.JSONDecoder(parse_constant=refuse_constant)
    buffer = ""
    array_started = False
    array_ended = False
    # An incomplete record is reparsed after each read, so scale the read size with the buffer.
    while chunk := text.read(max(page_chars, len(buffer) // _MAX_PAGES_PER_RECORD)):
        buffer += chunk
        if not array_started:
            start_match = _ARRAY_START_PATTERN.match(buffer)
            if start_match.end() == len(buffer) and not start_match[2]:
                buffer = start_match[1] or ""
                continue
            if not start_match[1]:
                raise ValueError("not an array")
            buffer = buffer[start_match.end() :]
            array_started = True
            array_ended = bool(start_match[2])
        if not array_ended and (end := _find_complete_records_end(buffer, decoder)):
            yield f"[{buffer[: end - 1]}]"
            buffer, array_ended = buffer[end:], buffer[end - 1] == "]"
        buffer = buffer[_WHITESPACE_PATTERN.match(buffer).end() :]
        if (array_ended and buffer) or len(buffer) > max_record_chars:
            raise ValueError("not one array of objects")
    if not array_ended:
        raise ValueError("the array is cut off")


def refuse_constant(name: str) -> None:
    """Reject `NaN` and `Infinity`, which Python's JSON decoder accepts by default."""
    raise ValueError(f"{name} is not JSON")


def _find_complete_records_end(text: str, decoder: json.JSONDecoder) -> int:
    """Return the end offset of the leading objects that are each followed by `,` or `]`."""
    end = 0
    while not text.endswith("]", 0, end):
        try:
            record, record_end = decoder.raw_decode(
                text, _WHITESPACE_PATTERN.match(text, end).end()
            )
        except json.JSONDecodeError:
            break
        if not isinstance(record, dict):
            raise ValueError("not an object")
        if not (separator := _SEPARATOR_PATTERN.match(text, record_end)):
            break
        end = separator.end()
    return end


def _read_listed_files(
    batches: Iterable[pa.RecordBatch], uri: str, page_bytes: int
) -> Iterator[pa.RecordBatch]:
    root = TaskLocation.of(uri)
    for batch in batches:
        row_indices, bodies, buffered_bytes = [], [], 0
        for row_index, relative_path in enumerate(batch["place"].to_pylist()):
            for body in _read_file_chunks(root / relative_path, page_bytes):
                row_indices.append(row_index)
                bodies.append(body)
                buffered_bytes += len(body or b"")
                if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                    yield batch.take(row_indices).append_column(
                        "body", _to_arrow_strings(bodies)
                    )
                    row_indices, bodies, buffered_bytes = [], [], 0
        if row_indices:
            yield batch.take(row_indices).append_column(
                "body", _to_arrow_strings(bodies)
            )


def _to_arrow_strings(bodies: list[bytes | None]) -> pa.Array:
    """Build a string array in the system memory pool, as Arrow's default retains freed buffers."""
    return pa.array(bodies, pa.binary(), memory_pool=pa.system_memory_pool()).view(
        pa.string()
    )


def _read_file_chunks(file: TaskLocation, page_bytes: int) -> Iterable[bytes | None]:
    """Return a file's content as UTF-8 chunks, or a single None if it can't be decoded or split."""

    def iter_chunks() -> Iterator[str]:
        page_chars = min(page_bytes, _OUTPUT_BATCH_BYTES)
        with io.TextIOWrapper(file.open(), "utf-8", newline="") as text:
            yield from split_json_array(
                text, page_chars, _MAX_PAGES_PER_RECORD * page_bytes
            )

    try:
        with file.open() as stream:
            if stream.size() <= page_bytes:
                body = stream.read()
                return [body if body.isascii() else body.decode().encode()]
        return (
            map(str.encode, iter_chunks()) if sum(1 for _ in iter_chunks()) else [b"[]"]
        )
    except (ValueError, RecursionError):
        return [None]
