"""A document quality classifier based on random-indexing word embeddings.

Each word has a sparse random index vector. Its context vector is the sum of its neighbours' index
vectors over the whole corpus, which Spark aggregates from per-task partial sums. Word vectors are
pooled into document features, and a small network maps those to a calibrated probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from requestlake.llm.frames import map_texts, utf8, with_struct_fields
from requestlake.llm.memory import release_memory
from requestlake.llm.network import Network, fit_network
from requestlake.llm.text import WHITE_SPACE, Words, iter_chunks, concat_texts, mix64

DIMENSIONS = 64

# Words are hashed into this many slots, so the model size is independent of the corpus.
VOCABULARY_SLOTS = 2**15

_NONZEROS = 4
_SLOTS_PER_ROW = 64
_POOLING_WORDS = 2**14
_LAGS = (1, 2)
_FEATURES = DIMENSIONS + len(_LAGS) + 2

# Byte classes: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_BYTE_KINDS = bytes(
    0 if b in WHITE_SPACE else 1 if b >= 0x80 or chr(b).isalnum() else 2
    for b in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A unit vector per vocabulary slot, and the network that scores the pooled features."""

    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train word vectors on all texts in `docs` and fit the classifier on `labels`.

    `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). The network is trained on
    at most `max_examples` labelled documents, sampled by id hash. Null labels and labels with no
    matching document are ignored. Duplicate ids resolve to the minimum label and the maximum text.
    With no training examples, the model scores every text 0.5.
    """
    vectors = word_vectors(docs)
    pooled = map_texts(
        lambda texts: zip(_pool_features(texts, vectors)),
        "values array<double>",
        "text",
    )
    examples = _sample_training_examples(docs, labels, max_examples)
    table = examples.select(
        "draw", "quality", pooled["values"].alias("features")
    ).toArrow()
    table = table.sort_by("draw")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    return QualityModel(vectors, fit_network(features, table["quality"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `predicted` (1 if >= 0.5).

    Null, empty and blank texts are all scored as having no words. Rows are scored independently
    without a shuffle, so duplicate rows get the same result and empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        scores = model.network.probabilities(
            _pool_features(texts, model.word_vectors)
        ).round(9)
        return ((score, int(score >= 0.5)) for score in scores.tolist())

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, predicted int", "text")
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute a unit vector per slot, weighting its context and index vectors equally.

    Words in similar contexts get similar vectors, and the index vector keeps them distinguishable.
    """
    schema = "part long, sums binary"
    partial_sums = docs.select(utf8("text")).mapInArrow(_partial_context_sums, schema)
    contexts = np.zeros(
        (VOCABULARY_SLOTS // _SLOTS_PER_ROW, _SLOTS_PER_ROW * DIMENSIONS)
    )
    for row in (
        partial_sums.groupBy("part").applyInArrow(_merge_context_sums, schema).collect()
    ):
        contexts[row["part"]] = np.frombuffer(row["sums"], np.int64)

    index_vectors = np.zeros((VOCABULARY_SLOTS, DIMENSIONS))
    for indices, signs in zip(*_index_vectors()):
        index_vectors[np.arange(VOCABULARY_SLOTS), indices] += signs
    return _l2_normalize(
        _l2_normalize(contexts.reshape(index_vectors.shape))
        + _l2_normalize(index_vectors)
    ).astype(np.float32)


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary slot of each word and the boundaries between texts.

    Case is preserved and punctuation runs count as words, since both are strong quality signals.
    """
    data, text_offsets = concat_texts(texts)
    byte_kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_kinds, prepend=np.uint8(0)) != 0)
    word_runs = np.flatnonzero(byte_kinds[boundaries] != 0)
    words = Words(data, text_offsets, boundaries[word_runs], boundaries[word_runs + 1])
    return words.hashes().view(np.int64) & (VOCABULARY_SLOTS - 1), words.bounds


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    # Hashes are uniform, so this prefilter leaves about 2 * limit rows for the single-task sort.
    fraction = min(1.0, (2 * limit + 100) / max(valid_labels.count(), 1))
    candidates = valid_labels.filter(col("draw") <= int(fraction * 2**64) - 2**63 - 1)
    sampled_labels = broadcast(candidates.orderBy("draw").limit(limit))
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return sampled_docs.groupBy("draw", "quality").agg(F.max("text").alias("text"))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of each slot's nonzero entries, one per band of dimensions."""
    hashes = mix64(np.arange(1, _NONZEROS * VOCABULARY_SLOTS + 1, dtype=np.uint64))
    hashes = hashes.view(np.int64).reshape(_NONZEROS, VOCABULARY_SLOTS)
    band_size = DIMENSIONS // _NONZEROS
    return hashes % band_size + band_size * np.arange(_NONZEROS)[:, None], np.where(
        hashes < 0, -1, 1
    )


def _partial_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each word, sum the next word's index vector and the previous word's reversed vector."""
    sums = np.zeros(VOCABULARY_SLOTS * DIMENSIONS, np.int64)
    index_vectors = list(zip(*_index_vectors()))
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            slots, bounds = word_slots(texts)
            text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
            same_text = text_idx[1:] == text_idx[:-1]
            left = slots[:-1][same_text]
            right = slots[1:][same_text]
            for indices, signs in index_vectors:
                np.add.at(sums, left * DIMENSIONS + indices[right], signs[right])
                np.add.at(
                    sums, (right + 1) * DIMENSIONS - 1 - indices[left], signs[left]
                )
    rows = sums.reshape(-1, _SLOTS_PER_ROW * DIMENSIONS)
    nonzero_parts = np.flatnonzero(rows.any(axis=1))
    packed = pa.array([rows[part].tobytes() for part in nonzero_parts], pa.binary())
    release_memory()
    yield pa.record_batch({"part": nonzero_parts, "sums": packed})


def _merge_context_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (value.as_py() for batch in batches for value in batch["sums"])
    total = sum(np.frombuffer(partial, np.int64) for partial in partials)
    yield pa.record_batch({"part": [key[0].as_py()], "sums": [total.tobytes()]})


def _pool_features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Compute each text's mean vector, nearby-word similarity, dispersion and length feature."""
    slots, bounds = word_slots(texts)
    sums = np.zeros((len(texts), DIMENSIONS + len(_LAGS)))
    for row, (text_start, text_end) in zip(sums, pairwise(bounds.tolist())):
        for start in range(text_start, text_end, _POOLING_WORDS):
            chunk = vectors.take(
                slots[start : min(start + _POOLING_WORDS, text_end)], axis=0
            )
            row[:DIMENSIONS] += chunk.sum(axis=0)
            row[DIMENSIONS:] += [
                np.einsum("ij,ij", chunk[lag:], chunk[:-lag]) for lag in _LAGS
            ]
    lengths = np.diff(bounds)
    means = sums / np.maximum(lengths, 1)[:, None]
    dispersion = 1 - np.linalg.norm(means[:, :DIMENSIONS], axis=1)
    return np.column_stack([means, dispersion, 1 / np.sqrt(1 + lengths)])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
