"""Language identification for documents that may mix languages.

Each language is modelled as a multinomial over hashed byte n-grams, counted over all labelled
documents. A document is split into short segments, each assumed to be in one language.
Expectation-maximisation (EM) estimates the language proportions, and a language is selected only if
its log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from requestlake.llm.frames import map_texts, utf8, with_struct_fields
from requestlake.llm.text import CHUNK_BYTES, iter_chunks, offsets

UNDETERMINED = "und"

# The model uses 1 MB per language, on the driver and in every task.
MAX_LANGUAGES = 256

_SLOT_BITS = 18
_SLOTS = 2**_SLOT_BITS
_NGRAM_ORDERS = (2, 4)
_SEGMENT_BYTES = 32
_SMOOTHING = 0.02
_EM_STEPS = 10

# N-grams overlap, so summing their log-likelihoods overstates the evidence by about this factor.
_OVERLAP = 4

_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, with one row per language and one column per hash slot."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of `text` per `lang`. Skip rows where either is null."""
    labelled = docs.select(col("lang").cast("string"), utf8("text")).dropna()
    lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(row["lang"] for row in lang_rows))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counts in _count_ngrams(batches).items():
            slots = np.flatnonzero(counts)
            lang_indices = np.full(len(slots), languages.index(lang))
            yield pa.record_batch(
                {"row": lang_indices, "slot": slots, "n": counts[slots]}
            )

    partial_counts = labelled.mapInArrow(count_partition, "row long, slot long, n long")
    totals = partial_counts.groupBy("row", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _SLOTS))
    counts[totals["row"].to_numpy(), totals["slot"].to_numpy()] = totals["n"].to_numpy()

    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _SLOTS)
    log_probabilities[:, 0] = 0
    return LanguageModel(languages, log_probabilities.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add the primary language `lang_pred` of each full `text`, its `score`, and all `languages`.

    `languages` lists the selected languages by descending share of the text, with exact ties broken
    by name. `score` is the expected share of the text in the primary language, so it is low for
    mixed or ambiguous texts. Each additional language must raise the log-likelihood by `penalty`
    plus half the logarithm of the number of segments.

    A text that is null or has no letters gets `und`, score 0 and no languages, as does every text
    if the model is empty. Rows are scored independently without a shuffle, so duplicate rows get
    the same result and empty input gives empty output. Existing columns are preserved unless an
    output column has the same name.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        valid_texts = {
            row: text for row, text in enumerate(map(_normalize_and_pad, texts)) if text
        }
        if valid_texts and model.languages:
            segments = _Segments.of(list(valid_texts.values()), model)
            full_mixture = segments.fit(
                np.ones((len(model.languages), len(valid_texts)))
            )
            shares = segments.select_mixture(full_mixture, penalty)
            for row, mixture, scores in zip(
                valid_texts, shares.T, segments.hedged(full_mixture).T
            ):
                ranked = np.argsort(-mixture, kind="stable")[
                    : np.count_nonzero(mixture)
                ]
                lang_shares = [
                    (model.languages[i], round(mixture[i], 6)) for i in ranked
                ]
                results[row] = (
                    lang_shares[0][0],
                    round(scores[ranked[0]], 6),
                    lang_shares,
                )
        return results

    return with_struct_fields(docs, map_texts(predict_batch, _RESULT_SCHEMA, "text"))


@dataclass(frozen=True)
class _Segments:
    """Segment likelihoods for a batch of texts. Matrices have one row per language and one column
    per segment (or per text, for shares)."""

    likelihoods: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], model: LanguageModel) -> "_Segments":
        data = b"".join(texts)
        log_likelihoods = np.zeros((len(model.languages), len(data) // _SEGMENT_BYTES))
        for start, slots in _ngram_slots(data):
            for totals, log_probs in zip(log_likelihoods, model.log_probabilities):
                totals[start : start + len(slots)] += log_probs.take(slots).sum(axis=1)
        log_ratios = np.maximum(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _OVERLAP, -30
        )
        sizes = np.count_nonzero(
            np.frombuffer(data, np.uint8).reshape(-1, _SEGMENT_BYTES), axis=1
        )
        segment_counts = np.array([len(text) // _SEGMENT_BYTES for text in texts])
        return cls(np.exp(log_ratios), sizes / _SEGMENT_BYTES, segment_counts)

    def select_mixture(self, full_mixture: np.ndarray, penalty: float) -> np.ndarray:
        """Add languages by descending share while the log-likelihood gain exceeds the penalty."""
        n_languages, n_texts = full_mixture.shape
        rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
        min_gain = penalty + np.log(self.per_text) / 2

        selected = (rank == 0).astype(float)
        log_likelihood = self._log_likelihood(selected)
        active = np.ones(n_texts, bool)
        for size in range(2, n_languages + 1):
            candidate = self.fit((rank < size).astype(float))
            previous = log_likelihood
            log_likelihood = self._log_likelihood(candidate)
            active &= log_likelihood - previous > min_gain
            if not active.any():
                break
            selected[:, active] = candidate[:, active]
        return selected

    def hedged(self, shares: np.ndarray) -> np.ndarray:
        """Run one more EM step from a smoothed prior that is nonzero for every language."""
        return self._step(shares * (self.per_text - 1) + 1)

    def fit(self, shares: np.ndarray) -> np.ndarray:
        """Run EM from the given shares. A share initialised to zero stays zero."""
        for _ in range(_EM_STEPS):
            shares = self._step(shares)
        return shares

    def _step(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        joint *= self.weights / joint.sum(axis=0)
        mass = self._sum_per_text(joint)
        return mass / mass.sum(axis=0)

    def _log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self._sum_per_text(
            self.weights * np.log(self._joint(shares).sum(axis=0))
        )

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.per_text, axis=1)

    def _sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets(self.per_text)[:-1], axis=-1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    counts = defaultdict(lambda: np.zeros(_SLOTS, np.int64))
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for code, lang in enumerate(labels.dictionary.to_pylist()):
            for texts in iter_chunks(
                batch["text"].filter(labels.indices.to_numpy() == code)
            ):
                for _, slots in _ngram_slots(b"".join(map(_normalize_and_pad, texts))):
                    counts[lang][1:] += np.bincount(slots.ravel(), minlength=_SLOTS)[1:]
    return counts


def _normalize_and_pad(text: bytes) -> bytes:
    """Lowercase, delimit words with single spaces, and zero-pad to a whole number of segments.

    Padding stops n-grams from crossing into the next text. Text with no letters gives empty bytes.
    """
    lowered = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowered)):
        return b""
    words = b" %b " % b" ".join(lowered.encode().translate(_LETTERS_ONLY).split())
    min_length = len(words) + max(_NGRAM_ORDERS) - 1
    return words.ljust(min_length + -min_length % _SEGMENT_BYTES, b"\0")


def _ngram_slots(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first segment index, hash slots per segment) for each chunk and n-gram order.

    Padding and the space before it map to slot 0, which doesn't contribute to the likelihood.
    """
    fourgrams = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = fourgrams[start : start + CHUNK_BYTES].copy()
        chunk *= (chunk & 0xFF != 0) & (chunk & 0xFF00 != 0)
        for order in _NGRAM_ORDERS:
            ngrams = chunk & np.uint32(256**order - 1)
            slots = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)
            yield start // _SEGMENT_BYTES, slots.astype(np.intp).reshape(
                -1, _SEGMENT_BYTES
            )
