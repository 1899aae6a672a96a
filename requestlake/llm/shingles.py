"""Build each document's set of word shingles, ordered by document frequency.

A corpus has about as many shingles as words, too many for one row each. Instead, documents are
partitioned into blocks and shingle hashes into buckets, both of bounded size. Each block sends each
bucket one packed row of partial counts and receives the totals for shingles that occur at least
twice. Even a shingle present in every document adds only one entry per block to its bucket.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from requestlake.llm.frames import utf8
from requestlake.llm.memory import releases_memory
from requestlake.llm.text import (
    iter_chunks,
    hash_sequences,
    mix64,
    offsets,
    split_words,
)

# Target bytes of input text per document block and per shingle bucket. One task holds each.
BLOCK_BYTES = 8 * 2**20
BUCKET_BYTES = 16 * 2**20

PARITY_WORDS = 4

# Batch size for bucket lookups, since a lookup needs several times the memory of its keys.
_LOOKUP_KEYS = 2**16

_ROW_OVERHEAD_BYTES = 128
_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "node": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int32()),
        "parities": pa.list_(pa.int64()),
    }
)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = hashes
    for shift in range(1, width):
        shingles = mix64(shingles[:-1]) + hashes[shift:]
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        elif end > start:
            yield hash_sequences(hashes[start:end], np.array([end - start]))
        else:
            yield hashes[:0]


def ranked_sets(docs: DataFrame, width: int, min_shared_ratio: Fraction) -> DataFrame:
    """Return `doc_id`, `variant` (a text hash) and shingle set `size` for each row of `docs`.

    If at least `min_shared_ratio` of a row's shingles occur in other documents, the row also gets
    its set's `digest`. At least one row for each such set additionally has:

    - `shared`, the shingles found in other documents, rarest first, and their `frequencies`;
    - `parities`, a bitmap in which each shared shingle toggles one bit, so the Hamming distance
      between two bitmaps is a lower bound on the number of shared shingles the sets differ in;
    - `node`, a unique id that decreases as the set's rarest shingles become more frequent, so the
      least edited document in a near-duplicate group sorts first.

    Counting uses truncated hashes, so a frequency may be overestimated. It is never underestimated
    and is the same for every occurrence of a shingle, which is sufficient for an exact join.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("variant"), utf8("text")
    )
    row_bytes = coalesce(length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    total_bytes = keyed_docs.select(F.sum(row_bytes)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(total_bytes / BLOCK_BYTES))
    counter = _ShingleCounter(
        width, max(parallelism, math.ceil(total_bytes / BUCKET_BYTES)), min_shared_ratio
    )

    def group_by_block():
        block = pmod(xxhash64("doc_id", "variant"), lit(n_blocks)).cast("int")
        return keyed_docs.select(
            block.alias("block"), struct("*").alias("row")
        ).groupBy("block")

    counts = group_by_block().applyInArrow(
        lambda block: counter.count(block), _COUNTS_SCHEMA
    )
    totals = counts.groupBy("bucket").applyInArrow(
        lambda bucket: _repeated_totals(bucket), _COUNTS_SCHEMA
    )
    cogrouped = group_by_block().cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda left, right: counter.rank(left, right), from_arrow_schema(_SETS_SCHEMA)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Runs two passes over a block: count its shingles, then rank them by global frequency."""

    width: int
    buckets: int
    least_shared: Fraction

    @releases_memory
    def count(self, block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [self._keys(np.concatenate(sets)) for sets in self._sets(block)]
        )
        keys.sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        keys = keys[is_boundary[:-1]]
        counts = np.diff(np.flatnonzero(is_boundary).astype(np.uint32))
        lengths = np.diff(np.searchsorted(keys, np.arange(self.buckets + 1) << 32))
        buckets = np.flatnonzero(lengths)
        block_ids = np.full(len(buckets), block["block"][0].as_py())
        return _pack(block_ids, buckets, lengths[buckets], keys, counts)

    @releases_memory
    def rank(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("bucket")
        lengths, keys, counts = _unpack(totals)
        buckets = np.repeat(totals["bucket"].to_numpy().astype(np.int64), lengths)
        repeated_keys = np.append(buckets << 32 | keys, np.iinfo(np.int64).max)

        base_id = block["block"][0].as_py() << 24
        results = []
        seen_digests = set()
        for shingles in chain.from_iterable(self._sets(block)):
            keys = self._keys(shingles)
            indices = np.searchsorted(repeated_keys, keys)
            is_shared = repeated_keys[indices] == keys
            result = {"size": len(shingles)}
            if np.count_nonzero(is_shared) >= max(1, self.least_shared * len(shingles)):
                result["digest"] = hashlib.blake2b(shingles, digest_size=16).digest()
                if result["digest"] not in seen_digests:
                    set_id = base_id + len(seen_digests)
                    result |= self._describe(
                        set_id, shingles, is_shared, counts[indices[is_shared]]
                    )
                    seen_digests.add(result["digest"])
            results.append(result)
        doc_id, variant, _ = block["row"].flatten()
        table = pa.Table.from_pylist(results, _SETS_SCHEMA)
        return table.set_column(0, "doc_id", doc_id).set_column(1, "variant", variant)

    def _describe(
        self,
        set_id: int,
        shingles: np.ndarray,
        is_shared: np.ndarray,
        frequencies: np.ndarray,
    ) -> dict:
        order = np.argsort(frequencies, kind="stable")
        frequencies = frequencies[order].astype(np.int32)
        prefix_length = int((1 - self.least_shared) * len(shingles)) + 1
        n_unshared = len(shingles) - len(frequencies)
        mean_log_frequency = (
            np.log2(frequencies[: prefix_length - n_unshared]).sum() / prefix_length
        )
        shared = shingles[is_shared][order].view(np.int64)
        bit_counts = np.bincount(
            shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        return {
            "node": set_id - (min(round(8 * mean_log_frequency), 255) << 55),
            "shared": shared,
            "frequencies": frequencies,
            "parities": np.packbits(bit_counts % 2).view(np.int64),
        }

    def _sets(self, block: pa.Table) -> Iterator[list[np.ndarray]]:
        for texts in iter_chunks(block["row"].flatten()[-1]):
            yield list(shingle_sets(texts, self.width))

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Build keys by replacing each hash's upper 32 bits with the bucket id they map to."""
        buckets = (shingles >> 32) * self.buckets >> 32
        return (buckets << 32 | shingles & 0xFFFFFFFF).view(np.int64)


@releases_memory
def _repeated_totals(bucket: pa.Table) -> pa.Table:
    """Replace each row's partial counts with global totals, dropping keys that occur only once."""
    lengths, keys, counts = _unpack(bucket)
    repeated_keys = _repeated_keys(keys, counts)
    if not len(repeated_keys):
        return bucket.slice(0, 0)

    totals = np.zeros(len(repeated_keys), np.int64)
    indices = np.empty(len(keys), np.int32)
    is_repeated = np.empty(len(keys), bool)
    for start in range(0, len(keys), _LOOKUP_KEYS):
        chunk = slice(start, start + _LOOKUP_KEYS)
        indices[chunk] = np.searchsorted(repeated_keys[:-1], keys[chunk])
        is_repeated[chunk] = repeated_keys[indices[chunk]] == keys[chunk]
        np.add.at(
            totals, indices[chunk], counts[chunk].astype(np.int64) * is_repeated[chunk]
        )

    totals = np.minimum(totals, 2**31 - 1).astype(np.uint32)[indices[is_repeated]]
    filtered_lengths = np.fromiter(
        map(np.count_nonzero, np.split(is_repeated, offsets(lengths)[1:-1])), int
    )
    result = _pack(
        bucket["block"], bucket["bucket"], filtered_lengths, keys[is_repeated], totals
    )
    return result.filter(filtered_lengths > 0)


def _repeated_keys(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return distinct keys with a total above 1. Sorting uses far less memory than a hash table."""
    sorted_keys = np.append(keys, keys[counts > 1])
    sorted_keys.sort()
    is_duplicate = sorted_keys[1:] == sorted_keys[:-1]
    return sorted_keys[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]


def _pack(
    blocks, buckets, lengths: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack keys and counts into binary columns, with `lengths[i]` 32-bit integers in row `i`."""
    offsets_buffer = pa.py_buffer((4 * offsets(lengths)).astype(np.int32))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            offsets_buffer,
            pa.py_buffer(values.astype(np.uint32, copy=False)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    id_columns = {
        "block": np.asarray(blocks, np.int32),
        "bucket": np.asarray(buckets, np.int32),
    }
    return pa.table(
        id_columns | {"keys": to_binary_array(keys), "counts": to_binary_array(counts)}
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the lengths, keys and counts from a table built by `_pack`."""
    keys = table["keys"].to_pylist()
    counts = table["counts"].to_pylist()
    lengths = np.fromiter(map(len, keys), np.int64) // 4
    return lengths, *(
        np.frombuffer(b"".join(column), np.uint32) for column in (keys, counts)
    )
