"""Deduplicate passages within and across documents using sliding spans of sentences.

A passage may start or end mid-sentence, or contain no sentence terminators at all. To catch long
duplicates in those cases too, a sparse sample of word windows is also treated as spans.

Tasks hash every span and deduplicate within each batch first. Only a batch's first occurrence of
each span is compared in the single global shuffle, so even a passage that appears in a third of all
documents contributes just one row per batch to its shuffle key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnull,
    rank,
    sort_array,
    struct,
    zip_with,
)

from requestlake.llm.frames import (
    document_key,
    join_by_document,
    map_texts,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from requestlake.llm.memory import release_memory, releases_memory
from requestlake.llm.text import (
    Words,
    iter_chunks,
    remove_ranges,
    hash_sequences,
    hash_windows,
    mix64,
    concat_aranges,
    split_words,
)
from requestlake.storage.scratch import materialize

_SENTENCE_TERMINATORS = np.isin(np.arange(256), list(b".!?"))
_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))

# Distinct sentences often share a prefix or suffix, so windows drop overlaps this short.
_STRAY_WORDS = 4

_OCCURRENCES_SCHEMA = (
    "digest long, tail int, id long, variant int, start int, end int, seen boolean"
)
_RESULT_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_chars long"


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths at which a run of consecutive sentences is unlikely to repeat by chance.

    A run needs both `sentences` sentences and `words` words, or else `words_alone` words. A passage
    of `passage_words` is detected regardless of sentence boundaries via a window of `window_words`.
    The closer these two values are, the less of the passage remains and the more windows are
    shuffled.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 30
    window_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.words_alone) < 1:
            raise ValueError("the limits of a span must be positive")
        if not 2 * _STRAY_WORDS < self.window_words <= self.passage_words:
            raise ValueError(
                f"a window must exceed {2 * _STRAY_WORDS} words and fit in a passage"
            )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence runs that satisfy `rule` from `text`, keeping the first occurrence.

    A sentence ends at a line end, or at a word ending in `.`, `!` or `?`, optionally followed by
    one closing quote or bracket. Runs are compared by a 96-bit hash of their words, ignoring ASCII
    case and whitespace differences. Occurrences are ordered by `doc_id` (nulls last), then by
    position in the text. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by their hash.

    Duplicate passages of at least `rule.passage_words` are removed even mid-sentence; by default at
    most fifteen of their words remain at either end. Words outside duplicate spans are never
    removed.

    Adds `removed_spans`, half-open code point ranges in the original text, and their total length,
    `n_removed_chars`. Texts without duplicates, including nulls, are unchanged, and fully
    duplicated texts become empty. No rows are dropped, empty input gives empty output, and other
    columns are preserved unless an output column has the same name.
    """
    cuts_col = unique_column_name(docs, "cuts")
    duplicate_spans = materialize(_find_duplicate_spans(docs, rule)).toDF(
        "key", cuts_col
    )
    docs_with_spans = join_by_document(docs, duplicate_spans, "left")
    result = map_texts(
        _remove_spans, _RESULT_SCHEMA, "text", col(cuts_col), isnull("text")
    )
    return with_struct_fields(docs_with_spans, result).drop(cuts_col)


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the disjoint byte ranges covered by duplicate spans for each affected document."""
    occurrences = docs.select(document_key().alias("key"), utf8("text")).mapInArrow(
        lambda batches: (
            _find_span_occurrences(batch, rule) for batch in batches if len(batch)
        ),
        _OCCURRENCES_SCHEMA,
    )
    window = Window.partitionBy("digest", "tail").orderBy(
        "seen", "id", "variant", "start"
    )
    duplicates = occurrences.withColumn("turn", rank().over(window)).filter(
        "seen OR turn > 1"
    )
    per_document = duplicates.groupBy("id", "variant").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    # Merge intervals: with both arrays sorted, a gap occurs where a start exceeds the previous end.
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends_sql = (
        "filter(ends, (stop, i) -> i + 1 = size(ends) OR get(starts, i + 1) > stop)"
    )
    cuts = zip_with(
        expr(starts_sql), expr(ends_sql), lambda start, end: array(start, end)
    )
    return per_document.select(struct("id", "variant").alias("key"), cuts.alias("cuts"))


@releases_memory
def _find_span_occurrences(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Return each span's first occurrence in a batch, plus merged duplicate ranges flagged `seen`.

    Those ranges need no global comparison, so they get synthetic digests that avoid shuffle skew.
    """
    keys = np.column_stack([field.to_numpy() for field in batch["key"].flatten()])
    keys, row_idx = np.unique(keys, axis=0, return_index=True)
    chunk_spans = (
        _extract_spans(split_words(texts), rule)
        for texts in iter_chunks(batch["text"].take(row_idx))
    )
    span_counts, digest, tail, start, end = map(np.concatenate, zip(*chunk_spans))
    release_memory()

    is_first = _is_first_occurrence(digest, tail)
    digest = digest[is_first]
    tail = tail[is_first].astype(np.int32)

    # Put the text index in the upper 32 bits so ranges from different texts never merge.
    start += np.repeat(np.arange(len(keys)) << 32, span_counts)
    end += np.repeat(np.arange(len(keys)) << 32, span_counts)
    seen_start, seen_end = _merge_intervals(start[~is_first], end[~is_first])
    start = np.append(start[is_first], seen_start)
    end = np.append(end[is_first], seen_end)
    doc_keys = keys[start >> 32]
    seen = np.arange(len(start)) >= is_first.sum()
    synthetic_digest = mix64(
        (doc_keys[seen, 0] * 2**31 + seen_start + doc_keys[seen, 1]).view(np.uint64)
    )
    return pa.record_batch(
        {
            "digest": np.append(digest, synthetic_digest).view(np.int64),
            "tail": np.append(tail, synthetic_digest.astype(np.int32)),
            "id": doc_keys[:, 0],
            "variant": doc_keys[:, 1].astype(np.int32),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "seen": seen,
        }
    )


def _is_first_occurrence(digest: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Flag the first span with each `digest`, and any later span whose `tail` differs from it."""
    order = np.argsort(digest)
    group_starts = np.flatnonzero(np.diff(digest[order], prepend=~digest[order[:1]]))
    first_idx = np.minimum.reduceat(order, group_starts)
    is_first = np.empty(len(digest), bool)
    is_first[order] = (
        np.repeat(tail[first_idx], np.diff(group_starts, append=len(digest)))
        != tail[order]
    )
    is_first[first_idx] = True
    return is_first


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals into disjoint ones."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def _extract_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return the span count per text, and the two hashes and byte range of each span."""
    hashes = words.hashes()
    bounds = words.bounds
    edges = _sentence_boundaries(words)
    spans_by_type = (
        find(hashes, bounds, edges, rule)
        for find in (_sentence_runs, _minimizer_windows)
    )
    starts, ends, digest, tail = map(np.concatenate, zip(*spans_by_type))
    order = np.argsort(starts, kind="stable")
    text_idx = np.searchsorted(bounds, starts[order], side="right") - 1
    return (
        np.bincount(text_idx, minlength=len(bounds) - 1),
        digest[order],
        tail[order],
        words.starts[starts[order]] - words.origins[text_idx],
        words.ends[ends[order] - 1] - words.origins[text_idx],
    )


def _sentence_runs(
    hashes: np.ndarray, bounds: np.ndarray, edges: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Return the word range and two hashes for runs of complete sentences.

    Only the shortest qualifying run starting at each sentence and the shortest ending at each
    sentence are returned. Together they cover every longer run, so those need no separate hash.
    """
    text_edges = np.searchsorted(edges, bounds)
    edge_idx = np.arange(len(edges))

    def seek_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(edges, edges + n_words)

    def seek_backward(n_words: int) -> np.ndarray:
        return np.searchsorted(edges, edges - n_words, side="right") - 1

    min_ends = np.minimum(
        np.maximum(edge_idx + rule.sentences, seek_forward(rule.words)),
        seek_forward(rule.words_alone),
    )
    max_starts = np.maximum(
        np.minimum(edge_idx - rule.sentences, seek_backward(rule.words)),
        seek_backward(rule.words_alone),
    )
    is_extra_run = (max_starts >= 0) & (min_ends[np.maximum(max_starts, 0)] != edge_idx)
    starts, ends = np.concatenate([edge_idx, max_starts[is_extra_run]]), np.concatenate(
        [min_ends, edge_idx[is_extra_run]]
    )
    text_idx = np.searchsorted(text_edges, starts, side="right")
    within_text = (text_idx == np.searchsorted(text_edges, ends)) & (ends < len(edges))
    starts, ends = starts[within_text], ends[within_text]

    sentence_hashes = hash_sequences(hashes, np.diff(edges))
    member_hashes = sentence_hashes[
        np.repeat(starts, ends - starts) + concat_aranges(ends - starts)
    ]
    digest, tail = (
        hash_sequences(member_hashes, ends - starts, seed) for seed in (1, 2)
    )
    return edges[starts], edges[ends], digest, tail


def _minimizer_windows(
    hashes: np.ndarray, bounds: np.ndarray, edges: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Return the word range and two hashes for windows that catch partially duplicated sentences.

    Each passage of `passage_words` is represented by its minimum-hash window. The selection depends
    only on the passage, so all copies select the same window, and overlapping passages usually
    share it (winnowing: Schleimer, Wilkerson and Aiken, 2003).
    """
    digest, tail = (hash_windows(hashes, rule.window_words, seed) for seed in (1, 2))
    passage_counts = np.maximum(np.diff(bounds) - rule.passage_words + 1, 0)
    minimizers = np.repeat(bounds[:-1], passage_counts) + concat_aranges(passage_counts)
    if len(minimizers):
        candidates = sliding_window_view(
            digest, rule.passage_words - rule.window_words + 1
        )
        minimizers += candidates.argmin(axis=1)[minimizers]
        minimizers = minimizers[np.diff(minimizers, prepend=-1) > 0]

    starts = minimizers
    ends = minimizers + rule.window_words
    next_edge = edges[np.searchsorted(edges, starts)]
    prev_edge = edges[np.searchsorted(edges, ends, side="right") - 1]
    starts = np.where(next_edge - starts <= _STRAY_WORDS, next_edge, starts)
    ends = np.where(ends - prev_edge <= _STRAY_WORDS, prev_edge, ends)
    return starts, ends, digest[minimizers], tail[minimizers]


def _sentence_boundaries(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    is_boundary = np.append(
        True,
        _SENTENCE_TERMINATORS[last_byte]
        | (_CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte]),
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return np.flatnonzero(is_boundary)


def _remove_spans(texts: list[bytes], cuts: list, nulls: list[bool]) -> Iterator[tuple]:
    for text, ranges, is_null in zip(texts, cuts, nulls):
        cleaned_text, spans = remove_ranges(text, ranges or [])
        n_removed_chars = sum(span["end"] - span["start"] for span in spans)
        yield (
            None if is_null else cleaned_text.decode(errors="replace")
        ), spans, n_removed_chars
