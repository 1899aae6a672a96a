"""Document fingerprints for paragraph-level change detection, using only SQL functions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Each digest
is added to one cell in each of three sections. A cell stores a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels their shared paragraphs. The difference
is decoded by peeling: a digest is recovered from a pure cell (one with a single digest) and
removed, which exposes more pure cells. If peeling stalls, both tables are rebuilt with four times
as many cells.

Tables are sparse, so cost scales with paragraph count rather than table size. Comparing versions
within a row needs no shuffle, and comparing two DataFrames shuffles their fingerprints.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from requestlake.llm.frames import unique_column_name
from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize

SECTIONS = 3

# Enough cells per section to decode about 70 differing paragraphs.
SECTION_CELLS = 32

# Section width for each decode attempt. The last fits more paragraphs than any text can contain.
_WIDTHS = [SECTION_CELLS * 4**attempt for attempt in range(16)]

# Maximum peeling passes before decoding fails and the next larger table is tried.
_PEELING_PASSES = 24

_CELLS_SCHEMA = (
    "array<struct<cell: bigint, count: int, digests: bigint, checks: bigint>>"
)
_PEELING_STATE_SCHEMA = f"struct<cells: {_CELLS_SCHEMA}, removed: array<bigint>, added: array<bigint>, stuck: boolean>"
_CHANGES_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, cells: bigint>"


def compare_versions(docs_df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Add a `fingerprint` of the full `text` and compare it with other versions in the same row.

    For each text column in `version_cols`, adds `<name>_fingerprint` and `<name>_changes`. The
    latter holds the digests of paragraphs `removed` from and `added` to `text`, the `likeness`
    (Jaccard similarity of the paragraph sets) and the number of `cells` needed to decode them.

    Null is treated as empty text, and two texts without paragraphs have likeness 1. Texts have
    equal fingerprints if they are identical or differ only in paragraph order or repetition.
    Duplicate rows get identical results, empty input yields empty output, and other columns are
    preserved unless an output column overwrites them.
    """
    sketch_cols = {
        name: unique_column_name(docs_df, f"sketch_of_{name}")
        for name in ["text", *version_cols]
    }
    sketches_df = docs_df.withColumns(
        {
            sketch_col: _build_sketch(col(name))
            for name, sketch_col in sketch_cols.items()
        }
    )
    base_sketch = col(sketch_cols["text"])
    results = {"fingerprint": _serialize_sketch(base_sketch)}
    for name in version_cols:
        results[f"{name}_fingerprint"] = _serialize_sketch(col(sketch_cols[name]))
        results[f"{name}_changes"] = _reconcile_sketches(
            base_sketch, col(sketch_cols[name])
        )
    return sketches_df.withColumns(results).drop(*sketch_cols.values())


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each `doc_id` in either snapshot with its text `changes`, as in `compare_versions`.

    Shuffles fingerprints, whose size is bounded regardless of text length. Full texts are shuffled
    only for documents that changed too much to decode, which are retried with larger IBLTs.

    Missing documents and null texts are treated as empty. Duplicate ids resolve to the text with
    the highest hash. Rows with a null id and other columns are ignored, and either snapshot may be
    empty.
    """
    snapshots = [
        df.select("doc_id", "text").dropna(subset="doc_id") for df in (old_df, new_df)
    ]
    changes = compare_fingerprints(col("old"), col("new")).alias("changes")
    first_pass_df = materialize(
        _join_snapshots(*snapshots, fingerprint).select("doc_id", changes)
    )

    failed_ids_df = materialize(
        first_pass_df.filter("changes IS NULL").select("doc_id")
    )
    retry_snapshots = (
        skew_join(df, failed_ids_df, ["doc_id"], "left_semi") for df in snapshots
    )
    versions_df = _join_snapshots(
        *retry_snapshots, lambda text: text
    ).withColumnRenamed("old", "text")
    retried_df = compare_versions(versions_df, ["new"]).select("doc_id", "new_changes")
    return first_pass_df.filter("changes IS NOT NULL").union(retried_df)


def fingerprint(text: Column) -> Column:
    """Return the text's minimum-size IBLT, serialized for `compare_fingerprints`."""
    return _serialize_sketch(_build_sketch(text))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute changes as in `compare_versions`, using only two stored fingerprints.

    Returns null if too many paragraphs differ, in which case the full texts must be compared.
    """
    cells = _subtract_tables(_parse_cells(old), _parse_cells(new))
    total_digests = sum(
        substring_index(serialized, ";", 1).cast("int") for serialized in (old, new)
    )
    return _decode(cells, lit(SECTION_CELLS).cast("long"), total_digests)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct `xxhash64` digests of a text's paragraphs (non-empty lines)."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return array_distinct(
        F.transform(paragraphs, lambda paragraph: xxhash64(paragraph))
    )


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Full outer join the snapshots on `doc_id`, with the transformed texts as `old` and `new`."""
    deduped_value = max_by(transform(col("text")), xxhash64("text"))
    old_values_df = old_df.groupBy("doc_id").agg(deduped_value.alias("old"))
    joined_df = old_values_df.join(
        new_df.groupBy("doc_id").agg(deduped_value.alias("new")), "doc_id", "full"
    )
    return joined_df.withColumns(
        {side: coalesce(side, transform(lit(""))) for side in ("old", "new")}
    )


def _build_sketch(text: Column) -> Column:
    """Return the text's minimum-size IBLT along with the digests needed to build larger ones."""
    width = lit(SECTION_CELLS).cast("long")
    return _let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), _build_table(digests, width).alias("cells")
        ),
    )


def _reconcile_sketches(old: Column, new: Column) -> Column:
    """Decode the difference of two sketches, retrying with larger IBLTs until it succeeds."""

    def try_decode(sketches: Column, width: Column) -> Column:
        tables = F.transform(
            sketches,
            lambda sketch: when(width == SECTION_CELLS, sketch["cells"]).otherwise(
                _build_table(sketch["digests"], width)
            ),
        )
        total_digests = size(sketches[0]["digests"]) + size(sketches[1]["digests"])
        return _decode(
            _let(tables, lambda pair: _subtract_tables(pair[0], pair[1])),
            width,
            total_digests,
        )

    return _let(
        array(old, new),
        lambda sketches: aggregate(
            lit(_WIDTHS),
            lit(None).cast(_CHANGES_SCHEMA),
            lambda changes, width: coalesce(changes, try_decode(sketches, width)),
        ),
    )


def _decode(cells: Column, width: Column, total_digests: Column) -> Column:
    """Decode the difference of two IBLTs by peeling, returning null if any cells remain.

    `total_digests` is the combined digest count of both tables.
    """

    def peel(state: Column) -> Column:
        def find_pure_digests(sign: int) -> Column:
            pure_cells = F.filter(
                state["cells"],
                lambda cell: (cell["count"] == sign)
                & (cell["checks"] == _checksum(cell["digests"])),
            )
            return array_distinct(pure_cells["digests"])

        def remove_digests(recovered: Column) -> Column:
            inverse_entries = concat(
                _entries(recovered[0], -1, width), _entries(recovered[1], 1, width)
            )
            return struct(
                _sum_by_cell(concat(state["cells"], inverse_entries)).alias("cells"),
                concat(state["removed"], recovered[0]).alias("removed"),
                concat(state["added"], recovered[1]).alias("added"),
                (size(recovered[0]) + size(recovered[1]) == 0).alias("stuck"),
            )

        is_done = state["stuck"] | (size(state["cells"]) == 0)
        return when(is_done, state).otherwise(
            _let(array(find_pure_digests(1), find_pure_digests(-1)), remove_digests)
        )

    def build_result(state: Column) -> Column:
        num_changed = size(state["removed"]) + size(state["added"])
        similarity = coalesce(
            try_divide(total_digests - num_changed, total_digests + num_changed),
            lit(1.0),
        )
        sorted_digests = [sort_array(state[side]) for side in ("removed", "added")]
        changes = struct(*sorted_digests, similarity, SECTIONS * width).cast(
            _CHANGES_SCHEMA
        )
        return when(size(state["cells"]) == 0, changes)

    initial_state = struct(cells, array(), array(), lit(False)).cast(
        _PEELING_STATE_SCHEMA
    )
    passes = sequence(lit(1), lit(_PEELING_PASSES))
    return aggregate(passes, initial_state, lambda state, _: peel(state), build_result)


def _build_table(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_entries(digests, 1, width))


def _subtract_tables(left: Column, right: Column) -> Column:
    negated = F.transform(
        right,
        lambda cell: _cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_by_cell(concat(left, negated))


def _entries(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (+1) or delete (-1) each digest in every section."""

    def build_entry(digest: Column, section: int) -> Column:
        cell_index = section * width + pmod(xxhash64(digest, width + section), width)
        return _cell(cell_index, lit(sign), digest, _checksum(digest))

    return flatten(
        F.transform(
            digests,
            lambda digest: array(*(build_entry(digest, i) for i in range(SECTIONS))),
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and return the non-empty cells in index order."""

    def merge_entries(a: Column, b: Column) -> Column:
        xor_sums = (a[field].bitwiseXOR(b[field]) for field in ("digests", "checks"))
        return _cell(a["cell"], a["count"] + b["count"], *xor_sums)

    def sum_runs(sorted_entries: Column) -> Column:
        def is_run_end(entry: Column, i: Column) -> Column:
            return ~get(sorted_entries, i + 1)["cell"].eqNullSafe(entry["cell"])

        def sum_run(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                merge_entries,
            )

        end_markers = F.transform(
            sorted_entries,
            lambda entry, i: when(is_run_end(entry, i), i + 1).otherwise(0),
        )
        return _let(
            array_remove(end_markers, 0),
            lambda ends: F.transform(
                ends,
                lambda end, i: sum_run(when(i == 0, 0).otherwise(ends[i - 1]), end),
            ),
        )

    return F.filter(
        _let(sort_array(entries), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _cell(index: Column, count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _serialize_sketch(sketch: Column) -> Column:
    """Serialize the paragraph count followed by the four fields of each non-empty cell."""

    def serialize_cell(cell: Column) -> Column:
        fields = ("cell", "count", "digests", "checks")
        return concat_ws(",", *(cell[field].cast("string") for field in fields))

    return _let(
        sketch,
        lambda s: concat_ws(
            ";",
            size(s["digests"]).cast("string"),
            F.transform(s["cells"], serialize_cell),
        ),
    )


def _parse_cells(serialized: Column) -> Column:
    cell_strings = F.slice(split(serialized, ";"), 2, SECTIONS * SECTION_CELLS)
    cell_fields = F.transform(cell_strings, lambda cell: split(cell, ","))
    return F.transform(
        cell_fields, lambda cell: _cell(*(cell[i] for i in range(4)))
    ).cast(_CELLS_SCHEMA)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(array(value), lambda bound: body(bound))[0]
