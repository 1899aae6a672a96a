"""Pack documents into training batches using length buckets that minimise padding.

Token counts are shuffled once, along with the token ids if requested. Only the length histogram,
which has at most one row per possible length, is collected to the driver, where dynamic
programming finds the bucket boundaries.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from requestlake.llm.frames import utf8
from requestlake.llm.memory import release_memory
from requestlake.llm.text import iter_chunks
from requestlake.llm.tokenizer import Tokenizer
from requestlake.storage.scratch import materialize

# Target number of sequences per window partition, each sorted and ranked by a single task.
SLICE_ROWS = 50_000


@dataclass(frozen=True)
class BatchShape:
    """Batch limits: up to `max_length` tokens per sequence, and at most `buckets` padded lengths.

    A batch holds as many sequences of one padded length as fit into `token_budget`.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and the longest sequence must fit the budget"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each `text`, split it into sequences, and assign them to batches.

    An end-of-text token is appended, so a null or empty text becomes a one-token sequence. A text
    longer than `shape.max_length` becomes several sequences; nothing is truncated. Duplicate rows
    and null `doc_id` values are preserved. Other columns are ignored, and empty input produces no
    sequences.

    The result has one row per sequence: `doc_id`, `piece` (its index in the text), `first_token`,
    `n_tokens`, the columns added by `assign_batches`, and `token_ids` if `with_ids` is set.
    """
    names = ["doc_id", "piece", "n_tokens"] + ["token_ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
    row_type = pa.struct(list(zip(names, types)))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_chunks(batch["text"]):
                rows = []
                for text, doc_id in zip(texts, doc_ids):
                    tokens = chain.from_iterable(encode(text.decode(errors="replace")))
                    for sequence_index, ids in enumerate(
                        batched(tokens, shape.max_length)
                    ):
                        rows.append(
                            (doc_id, sequence_index, len(ids), ids)[: len(names)]
                        )
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            release_memory()

    schema = (
        "doc_id long, piece int, n_tokens int" + ", token_ids array<int>" * with_ids
    )
    sequences = docs.select(col("doc_id").cast("long"), utf8("text")).mapInArrow(
        tokenize, schema
    )
    first_token = (col("piece").cast("long") * shape.max_length).alias("first_token")
    return assign_batches(
        materialize(sequences.select(*names[:2], first_token, *names[2:])), shape
    )


def assign_batches(sequences: DataFrame, shape: BatchShape) -> DataFrame:
    """Add `bucket`, `padded_length`, `padding`, `batch_id` and `slot` to each sequence.

    `n_tokens` must be between 1 and `shape.max_length`. Within a bucket, sequences are ordered by a
    hash of `doc_id` and `piece`, which mixes the sources and doesn't depend on partitioning. Only
    the last batch of each bucket may be partial, and batch ids are consecutive from 0.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, shape.buckets) or [
        shape.max_length
    ]
    batch_sizes = [shape.token_budget // boundary for boundary in boundaries]
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_counts = [
        -(-count // batch_size) for count, batch_size in zip(bucket_sizes, batch_sizes)
    ]
    batch_offsets = np.cumsum([0, *batch_counts]).tolist()

    def lookup(bucket_values: list[int]):
        return lit(bucket_values)[col("bucket")]

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    bucketed = sequences.select(struct("*").alias("row"), bucket.alias("bucket"))
    ranked = _rank_within_buckets(bucketed, max(bucket_sizes))
    batch_size = lookup(batch_sizes)
    return ranked.select(
        "row.*",
        "bucket",
        lookup(boundaries).alias("padded_length"),
        (lookup(boundaries) - col("row.n_tokens")).alias("padding"),
        (lookup(batch_offsets) + call_function("div", "rank", batch_size)).alias(
            "batch_id"
        ),
        (col("rank") % batch_size).cast("int").alias("slot"),
    )


def pad_sequences(packed: DataFrame, pad_id: int) -> DataFrame:
    """Replace `token_ids` with `input_ids` padded to `padded_length`. Requires `with_ids`."""
    input_ids = concat("token_ids", array_repeat(lit(pad_id), "padding"))
    return packed.withColumn("input_ids", input_ids).drop("token_ids")


def padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Pad sequences packed using `with_ids`, then group them with `stack_batches`."""
    return stack_batches(pad_sequences(packed, pad_id))


def stack_batches(padded: DataFrame) -> DataFrame:
    """Aggregate the output of `pad_sequences` into one row per batch, bounded by the token budget.

    Each row has `batch_id` and the arrays `doc_ids`, `lengths` and `input_ids`, ordered by slot.
    """
    ids = col("input_ids").alias("ids")
    rows = sort_array(collect_list(struct("slot", "doc_id", "n_tokens", ids))).alias(
        "rows"
    )
    batches = padded.groupBy("batch_id").agg(rows)
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS input_ids",
    )


def optimal_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` padded lengths, in ascending order, that minimise total padding.

    `histogram` maps lengths to counts. Ties are broken in favour of lower boundaries.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    cum_counts = np.cumsum([histogram[length] for length in lengths.tolist()])

    # `costs[i]` is the minimum padded size of the sequences up to `lengths[i]` in `n_used` buckets.
    costs, backpointers = lengths * cum_counts, []
    for n_used in range(1, buckets):
        next_costs = costs.copy()
        previous = np.zeros(len(lengths), np.int64)
        for end in range(n_used, len(lengths)):
            splits = slice(n_used - 1, end)
            split_costs = costs[splits] + lengths[end] * (
                cum_counts[end] - cum_counts[splits]
            )
            next_costs[end], previous[end] = (
                split_costs.min(),
                split_costs.argmin() + n_used - 1,
            )
        costs = next_costs
        backpointers.append(previous)

    boundary_indices = [len(lengths) - 1]
    for previous in reversed(backpointers):
        boundary_indices.append(previous[boundary_indices[-1]])
    return lengths[boundary_indices[::-1]].tolist()


def _rank_within_buckets(df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Add a zero-based `rank` within each bucket, without shuffling a whole bucket to one task.

    The hash range is split into slices. A row's rank is its position within its slice plus the
    total size of the preceding slices.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = math.ceil(
        math.log2(max(2, n_partitions, max_bucket_size / SLICE_ROWS))
    )
    hashed = df.withColumn("draw", xxhash64("row.doc_id", "row.piece"))
    sliced = hashed.withColumn("slice", shiftright("draw", 64 - slice_bits))

    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    slice_sizes = sliced.groupBy("bucket", "slice").count()
    offsets = slice_sizes.select(
        "bucket", "slice", (running_total - col("count")).alias("start")
    )
    row_num = row_number().over(
        Window.partitionBy("bucket", "slice").orderBy("draw", "row")
    )
    return sliced.join(offsets, ["bucket", "slice"]).withColumn(
        "rank", col("start") + row_num - 1
    )
