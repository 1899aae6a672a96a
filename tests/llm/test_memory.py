import multiprocessing
import re
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from requestlake.llm import sentence_spans, shingles
from tests.llm.support import generate_text


def resident_mb(metric: str = "VmRSS") -> float:
    return (
        int(re.search(rf"{metric}:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def run_in_new_process(function):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(function).result()


def make_bucket(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Build a single bucket with one row of `keys` and `counts` per block."""
    num_blocks, keys_per_block = keys.shape
    lengths = np.full(num_blocks, keys_per_block)
    return shingles._pack(
        range(num_blocks), [0] * num_blocks, lengths, keys.ravel(), counts.ravel()
    )


def peak_of_a_full_bucket() -> float:
    keys = (np.arange(2_800_000, dtype=np.uint32) % 2_500_000).reshape(28, -1)
    counts = np.ones_like(keys)
    shingles._repeated_totals(make_bucket(keys[:, :9], counts[:, :9]))
    bucket = make_bucket(keys, counts)
    baseline_mb = resident_mb()
    shingles._repeated_totals(bucket)
    return resident_mb("VmHWM") - baseline_mb


def kept_after_a_batch_of_spans() -> float:
    keys = [{"id": n, "variant": 0} for n in range(5_000)]
    batch = pa.record_batch(
        {"key": keys, "text": [generate_text(0, 60).encode()] * len(keys)}
    )
    sentence_spans._find_span_occurrences(batch.slice(0, 2), sentence_spans.SpanRule())
    baseline_mb = resident_mb()
    sentence_spans._find_span_occurrences(batch, sentence_spans.SpanRule())
    return resident_mb() - baseline_mb


def test_full_shingle_bucket_aggregation_has_bounded_peak_memory():
    assert run_in_new_process(peak_of_a_full_bucket) < 100


def test_worker_releases_memory_after_batch():
    assert run_in_new_process(kept_after_a_batch_of_spans) < 15


@pytest.mark.parametrize(
    ("key_range", "most"), [(40, 3), (400, 2), (2**32, 2), (2**32, 1)]
)
def test_returns_global_counts_of_repeated_keys_for_each_block(
    monkeypatch, key_range, most
):
    monkeypatch.setattr(shingles, "_LOOKUP_KEYS", 7)
    rng = np.random.default_rng(0)
    keys = np.sort([rng.choice(key_range, 30, replace=False) for _ in range(5)])
    counts = rng.integers(1, most + 1, keys.shape)
    totals = Counter(np.repeat(keys.ravel(), counts.ravel()))

    result = shingles._repeated_totals(make_bucket(keys, counts))
    lengths, *columns = shingles._unpack(result)
    assert list(zip(np.repeat(result["block"].to_numpy(), lengths), *columns)) == [
        (n, key, totals[key])
        for n, row in enumerate(keys)
        for key in row
        if totals[key] > 1
    ]


def test_span_is_duplicate_only_if_both_hashes_match_first_occurrence():
    digest, tail = np.array([[7, 0, 7, 7, 2**64 - 1, 0], [1, 2, 1, 3, 1, 2]], np.uint64)
    assert sentence_spans._is_first_occurrence(digest, tail).tolist() == [
        True,
        True,
        False,
        True,
        True,
        False,
    ]
    assert sentence_spans._is_first_occurrence(digest[:0], tail[:0]).tolist() == []


def test_total_saturates_at_int32_max():
    bucket = make_bucket(np.full((3, 1), 2**32 - 1), np.full((3, 1), 2**31))
    assert (
        shingles._unpack(shingles._repeated_totals(bucket))[2].tolist()
        == [2**31 - 1] * 3
    )
