"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a generalised suffix automaton. Each task streams its documents'
words through it, so the corpus is scanned once and never shuffled. A benchmark too large for one
automaton is split into shards of bounded size, each requiring a separate pass.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from requestlake.llm.frames import (
    document_key,
    join_by_document,
    map_texts,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from requestlake.llm.suffix_automaton import SuffixAutomaton
from requestlake.llm.text import (
    Words,
    remove_ranges,
    merge_ranges,
    offsets,
    split_words,
)
from requestlake.storage.scratch import materialize, workspace

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())

_MATCHES_SCHEMA = "ranges array<array<long>>, items array<string>"
_RESULT_SCHEMA = (
    "text string, removed_spans array<struct<start: int, end: int>>, "
    "n_words long, n_hit long, items array<string>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts as a leak once it spans `words` words or a `coverage` fraction of the item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive, and coverage above 0 and at most 1"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum leak length for an item of `item_words` words."""
        return min(self.words, math.ceil(round(self.coverage * item_words, 9)))


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Remove every span of `text` that matches a benchmark item and meets the `limits`.

    `benchmark_df` has `item_id` and `text`. Words are compared by 64-bit hash after lowercasing A-Z
    and splitting on ASCII punctuation and whitespace. Each automaton covers about `shard_bytes` of
    item text, and needs roughly 15x that much memory per task and 70x on the driver to build.

    Adds `removed_spans` (half-open code point ranges), `n_words`, `n_hit` (words inside a leak) and
    `items` (leaked item ids as sorted distinct strings), all relative to the original text.

    Texts without leaks, including nulls, are unchanged. Items without words match nothing, items
    sharing an id count as one, and matches of an item with a null id are removed but not listed.
    An empty benchmark removes nothing. Duplicate rows get identical results, empty input yields
    empty output, and other columns are preserved unless an output column overwrites them.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), utf8("text")
    ).distinct()
    total_bytes = items_df.select(F.sum(F.length("text") + 16)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    item_shard = pmod(xxhash64("item_id", "text"), lit(num_shards))

    def build_matcher(shard: int) -> _Matcher:
        shard_df = items_df.where((item_shard == shard) & isnotnull("text"))
        return _Matcher(
            [(row["item_id"], bytes(row["text"])) for row in shard_df.collect()], limits
        )

    if num_shards == 1:
        return _remove_leaks(
            docs_df,
            build_matcher(0),
            lit(None).cast(f"array<struct<{_MATCHES_SCHEMA}>>"),
        )
    matches_col = unique_column_name(docs_df, "earlier")
    matches_df = _matches_per_document(
        docs_df, map(build_matcher, range(1, num_shards))
    ).toDF("key", matches_col)
    joined_df = join_by_document(docs_df, matches_df, "left")
    return _remove_leaks(joined_df, build_matcher(0), col(matches_col)).drop(
        matches_col
    )


class _LeakWindows:
    """The items' minimum-length leaks (windows), numbered and indexed by automaton state."""

    def __init__(
        self,
        automaton: SuffixAutomaton,
        sequences: list[np.ndarray],
        widths: np.ndarray,
    ) -> None:
        states = [
            np.unique(
                np.fromiter(automaton.window_states(sequence.tolist(), width), np.int64)
            )
            for sequence, width in zip(sequences, widths.tolist())
        ]
        item_indices = np.repeat(
            np.arange(len(states)), [len(item_states) for item_states in states]
        )
        window_keys = (
            np.concatenate([item_indices[:0], *states]) << 32 | widths[item_indices]
        )
        windows, items_per_window = np.unique(window_keys, return_counts=True)
        windows_per_state = np.bincount(windows >> 32, minlength=len(automaton.links))

        self.widths = _to_compact_array(windows & 0xFFFFFFFF)
        self._links = automaton.links
        self._first_window = _to_compact_array(offsets(windows_per_state))
        self._first_owner = _to_compact_array(offsets(items_per_window))
        self._owners = _to_compact_array(item_indices[np.argsort(window_keys)])

        # Map each state to the nearest state on its suffix link chain that has windows, or to 0.
        self._nearest = _to_compact_array(np.zeros_like(windows_per_state))
        for state in _to_compact_array(np.argsort(automaton.lengths)[1:]):
            self._nearest[state] = (
                state if windows_per_state[state] else self._nearest[self._links[state]]
            )

    def ending(self, state: int, length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of the match with the given state and length."""
        while state := self._nearest[state]:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self.widths[window] <= length:
                    yield window
            state = self._links[state]

    def owners(self, window: int) -> array:
        """Return the indices of the sequences that contain `window`."""
        return self._owners[self._first_owner[window] : self._first_owner[window + 1]]


class _Matcher:
    """Matches texts against a set of benchmark items using a suffix automaton."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], limits: MatchThresholds
    ) -> None:
        words = split_words([text for _, text in items], _SEPARATORS)
        symbols, vocabulary = pd.factorize(words.hashes())
        sequences = np.split(symbols, words.bounds[1:-1])
        sizes = np.diff(words.bounds)
        widths = np.array([limits.window(size) for size in sizes.tolist()], np.int64)
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary = pd.Index(vocabulary)
        self.neighbours = pd.Index(self._pair_codes(symbols)).unique()
        self.automaton = SuffixAutomaton(sequence.tolist() for sequence in sequences)
        self.windows = _LeakWindows(self.automaton, sequences, widths)
        self.shortest_window = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.shortest_window, symbols, np.repeat(widths, sizes))

    def find(self, words: Words) -> list[tuple[list, set]]:
        """Return the leaked word ranges and matching item ids for each text."""
        symbols = self.vocabulary.get_indexer(words.hashes())
        bounds = words.bounds
        results = [([], set()) for _ in bounds[1:]]
        for start, end in self._stretches(symbols, bounds):
            text_index = np.searchsorted(bounds, start, side="right") - 1
            ranges, windows = results[text_index]
            matches = self.automaton.longest_matches(symbols[start:end].tolist())
            for position, match in enumerate(
                matches, start - int(bounds[text_index]) + 1
            ):
                for window in self.windows.ending(*match):
                    ranges.append([position - self.windows.widths[window], position])
                    windows.add(window)
        return [
            (merge_ranges(ranges), self._items_with(windows))
            for ranges, windows in results
        ]

    def _items_with(self, windows: set[int]) -> set[str]:
        item_indices = set().union(*map(self.windows.owners, windows))
        return {self.item_ids[index] for index in item_indices} - {None}

    def _stretches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Split the words into candidate segments wherever the automaton would reset.

        It resets at any bigram that occurs in no item. A segment shorter than every window for its
        words cannot contain a leak and is skipped.
        """
        is_boundary = np.ones(len(symbols) + 1, bool)
        in_vocab = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        is_boundary[in_vocab + 1] = (
            self.neighbours.get_indexer(self._pair_codes(symbols)[in_vocab]) < 0
        )
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        min_lengths = np.minimum.reduceat(self.shortest_window[symbols], splits[:-1])
        candidates = np.flatnonzero(np.diff(splits) >= min_lengths)
        return zip(splits[candidates].tolist(), splits[candidates + 1].tolist())

    def _pair_codes(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1] * len(self.vocabulary) + symbols[1:]


def _to_compact_array(values: np.ndarray) -> array:
    """Convert to an `array`: as compact as NumPy, with several times faster scalar access."""
    return array("i", values.astype(np.intc).tobytes())


def _matches_per_document(
    docs_df: DataFrame, matchers: Iterator[_Matcher]
) -> DataFrame:
    """Collect the matches from all `matchers` into one row per contaminated document."""

    def apply_matcher(matcher: _Matcher) -> DataFrame:
        def find_matches(texts: list[bytes]) -> list[tuple]:
            return matcher.find(split_words(texts, _SEPARATORS))

        matches = map_texts(find_matches, _MATCHES_SCHEMA, "text").alias("found")
        return docs_df.select(
            document_key().alias("key"), explode(F.array(matches)).alias("found")
        )

    with workspace(docs_df.sparkSession) as store:
        leaks_df, *other_dfs = [
            store(apply_matcher(matcher).where("size(found.ranges) > 0"))
            for matcher in matchers
        ]
        for shard_df in other_dfs:
            leaks_df = leaks_df.union(shard_df)
        return materialize(
            leaks_df.groupBy("key").agg(collect_list("found").alias("found"))
        )


def _remove_leaks(
    docs_df: DataFrame, matcher: _Matcher, prior_matches: Column
) -> DataFrame:
    def clean_batch(
        texts: list[bytes], other_shard_matches: list, is_null: list[bool]
    ) -> Iterator[tuple]:
        words = split_words(texts, _SEPARATORS)
        bounds = words.bounds.tolist()
        for row, (ranges, items) in enumerate(matcher.find(words)):
            for other in other_shard_matches[row] or []:
                ranges, items = merge_ranges(ranges + other["ranges"]), items.union(
                    other["items"]
                )
            first_word, text_offset = bounds[row], words.origins[row]
            byte_ranges = [
                (
                    words.starts[first_word + start] - text_offset,
                    words.ends[first_word + end - 1] - text_offset,
                )
                for start, end in ranges
            ]
            cleaned, spans = remove_ranges(texts[row], byte_ranges)
            text = None if is_null[row] else cleaned.decode(errors="replace")
            n_hit = sum(end - start for start, end in ranges)
            yield text, spans, bounds[row + 1] - first_word, n_hit, sorted(items)

    return with_struct_fields(
        docs_df,
        map_texts(clean_batch, _RESULT_SCHEMA, "text", prior_matches, isnull("text")),
    )
