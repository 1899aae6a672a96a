import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, sort_array

from requestlake.llm.fingerprints import (
    SECTION_CELLS,
    SECTIONS,
    compare_fingerprints,
    compare_snapshots,
    compare_versions,
    paragraph_digests,
)
from requestlake.session import create_literal_df
from requestlake.storage.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, rows


def paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {n}" for n in numbers)


def compare_text_pairs(spark, *pairs):
    versions = [(n, *pair) for n, pair in enumerate(pairs)]
    return compare_versions(
        create_literal_df(spark, versions, "n int, text string, new string"), ["new"]
    )


def test_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(5)
    samples = [
        [rng.choices(range(size + 1), k=size) for _ in "ab"]
        for size in range(0, 400, 3)
    ]
    result = compare_text_pairs(
        spark, *((paragraphs(old), paragraphs(new)) for old, new in samples)
    )
    old_digests = paragraph_digests(col("text"))
    new_digests = paragraph_digests(col("new"))
    actual = result.select(
        "new_changes.*",
        sort_array(array_except(old_digests, new_digests)).alias("only_old"),
        sort_array(array_except(new_digests, old_digests)).alias("only_new"),
    ).collect()
    for row, (a, b) in zip(actual, samples, strict=True):
        assert (row.removed, row.added) == (row.only_old, row.only_new)
        assert row.likeness == pytest.approx(
            len({*a} & {*b}) / len({*a, *b}) if a else 1
        )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = paragraphs(range(30_000))
    result = compare_text_pairs(
        spark, (long_text, paragraphs(range(1, 30_001))), (long_text, "Other")
    )
    small_diff, large_diff = rows(
        result, "n", "new_changes.cells", F.size("new_changes.removed")
    )
    assert small_diff[1:] == (SECTIONS * SECTION_CELLS, 1)
    assert large_diff[1] > large_diff[2] == 30_000


def test_stored_fingerprints_decode_only_small_diffs(spark):
    old_text = paragraphs(range(1_000))
    result = compare_text_pairs(
        spark, (old_text, paragraphs(range(3, 1_002))), (old_text, ""), ("", None)
    )
    fingerprint_diff = compare_fingerprints(col("fingerprint"), col("new_fingerprint"))
    small_diff, large_diff, no_diff = (
        materialize(result).sort("n").select(fingerprint_diff, "new_changes").collect()
    )
    assert small_diff[0] == small_diff[1] and (
        len(small_diff[0].removed),
        len(small_diff[0].added),
    ) == (3, 2)
    assert large_diff[0] is None and no_diff[0].likeness == 1


def test_compare_snapshots_matches_compare_versions(spark, as_if_large):
    old_text = paragraphs(range(600))
    pairs = [
        (old_text, paragraphs(range(shift, 600 + shift)))
        for shift in (0, 1, 20, 45, 300, 600)
    ]
    actual = compare_snapshots(*(documents(spark, texts) for texts in zip(*pairs)))
    expected = rows(compare_text_pairs(spark, *pairs), "n", "new_changes")
    assert rows(actual) == expected
    assert {changes["cells"] > SECTIONS * SECTION_CELLS for _, changes in expected} == {
        False,
        True,
    }


def test_compare_snapshots_handles_nulls_duplicates_and_unmatched_ids(spark):
    def count_changes(old_rows, new_rows):
        result = compare_snapshots(
            with_clashing_columns(documents(spark, old_rows), "new"),
            documents(spark, new_rows),
        )
        return [
            (doc_id, len(diff["removed"]), len(diff["added"]))
            for doc_id, diff in rows(result)
        ]

    old_rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, None),
        (3, paragraphs(range(500))),
        (None, "x"),
    ]
    new_rows = [(1, "a\nc"), (1, "a\nd"), (2, ""), (4, "e"), (None, "y")]
    assert count_changes(old_rows, new_rows) == [
        (1, 1, 1),
        (2, 0, 0),
        (3, 500, 0),
        (4, 0, 1),
    ]
    assert count_changes([], []) == []


def test_null_is_treated_as_empty_and_equal_paragraph_sets_share_fingerprint(spark):
    result = compare_text_pairs(
        spark, (None, ""), ("a\nb", "a\nb"), ("a\n\nb\na", "b\na"), ("a", "A")
    )
    fingerprints_match = col("fingerprint") == col("new_fingerprint")
    actual = [
        row[1:] for row in rows(result, "n", fingerprints_match, "new_changes.likeness")
    ]
    assert actual == [(True, 1.0), (True, 1.0), (True, 1.0), (False, 0.0)]
    assert rows(compare_text_pairs(spark), "n") == []


def test_preserves_duplicates_and_extra_columns_without_python_udf_or_shuffle(spark):
    versions = materialize(
        create_literal_df(spark, [("a", "b")] * 2, "text string, new string")
    )
    result = compare_versions(
        with_clashing_columns(versions, "fingerprint", "cells"), ["new"]
    )
    assert_clashing_columns_preserved(result)
    assert result.count() == 2
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
