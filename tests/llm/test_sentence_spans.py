import random
import re
from itertools import accumulate

import pytest

from requestlake.llm import corpus, queries
from requestlake.llm.sentence_spans import SpanRule, remove_repeated_spans
from requestlake.llm.text import hash_windows, split_words
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import rows, values

PASSAGE = generate_text("passage", 7)


def split_sentences(text: str) -> list[tuple[str, ...]]:
    sentences = re.split(
        r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text, flags=re.ASCII
    )
    return [tuple(sentence.split()) for sentence in sentences if sentence.split()]


def sentence_ngrams(text: str, length: int) -> list[tuple[bytes, ...]]:
    tokens = text.encode().lower().split()
    return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]


def find_repeated_window_positions(text: str, rule: SpanRule, seen: set) -> set[int]:
    """Return word positions in winnowed windows already in `seen`, adding new windows to it."""
    windows = sentence_ngrams(text, rule.window_words)
    hashes = hash_windows(
        split_words([text.encode()]).hashes(), rule.window_words, 1
    ).tolist()
    windows_per_passage = rule.passage_words - rule.window_words + 1
    passage_starts = range(len(windows) - windows_per_passage + 1)
    sentence_bounds = [0, *accumulate(map(len, split_sentences(text)))]
    positions = set()
    for start in sorted(
        {
            min(range(i, i + windows_per_passage), key=hashes.__getitem__)
            for i in passage_starts
        }
    ):
        if windows[start] in seen:
            end = start + rule.window_words
            span_start = min(
                (bound for bound in sentence_bounds if start <= bound <= start + 4),
                default=start,
            )
            span_end = max(
                (bound for bound in sentence_bounds if end - 4 <= bound <= end),
                default=end,
            )
            positions.update(range(span_start, span_end))
        seen.add(windows[start])
    return positions


def brute_force_remove_spans(
    texts: list[str], rule: SpanRule, longest: int = 10**6
) -> list[list[str]]:
    """Return each text's remaining words after checking every eligible span and winnowed window."""
    seen_spans = set()
    seen_windows = set()
    results = []
    for text in texts:
        sentences, removed_sentences = split_sentences(text), set()
        lowercased = split_sentences(text.encode().lower().decode())
        for start in range(len(sentences)):
            for end in range(start + 1, min(start + longest, len(sentences)) + 1):
                span = tuple(lowercased[start:end])
                word_count = sum(map(len, span))
                if word_count >= (
                    rule.words if len(span) >= rule.sentences else rule.words_alone
                ):
                    removed_sentences.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        removed_positions = find_repeated_window_positions(text, rule, seen_windows)
        indexed_words = enumerate(
            (i, word) for i, sentence in enumerate(sentences) for word in sentence
        )
        results.append(
            [
                word
                for pos, (i, word) in indexed_words
                if i not in removed_sentences and pos not in removed_positions
            ]
        )
    return results


def cleaned(spark, texts, **options):
    result_df = remove_repeated_spans(documents(spark, texts), **options)
    return [text for _, text in rows(result_df, "doc_id", "text")]


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize(
    "rule",
    [
        SpanRule(3, 6, 9),
        SpanRule(2, 1, 100),
        SpanRule(window_words=9, passage_words=11),
    ],
)
def test_random_texts_match_brute_force(spark, as_if_large, rule, partitions):
    rng = random.Random(1)
    sentence_pool = [
        generate_text(n, 1, length=rng.choice([1, 1, 2, 3, 5, 10])) for n in range(14)
    ]
    sentence_pool += ['said "so."', "no stop\n", "WHY?", "why?"]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", " \t"])
            for _ in range(n % 15)
        )
        for n in range(90)
    ]
    result_df = remove_repeated_spans(
        documents(spark, texts).repartition(partitions), rule
    )
    assert [
        text.split() for _, text in rows(result_df, "doc_id", "text")
    ] == brute_force_remove_spans(texts, rule)


def test_query_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = [
        text for _, text in rows(corpus.documents(spark, data_dir), "doc_id", "text")
    ]
    actual = rows(queries.texts_without_repeats(spark, data_dir), "doc_id", "text")
    assert [text.split() for _, text in actual] == brute_force_remove_spans(
        texts, SpanRule(), longest=25
    )


def test_keeps_first_occurrence_and_reports_removed_duplicates(spark):
    later_text = f"Café first.\n{PASSAGE} And last."
    result_df = remove_repeated_spans(
        documents(spark, [(9, later_text), (2, PASSAGE), (5, PASSAGE)])
    )
    first, second, third = result_df.sort("doc_id").collect()
    assert (first.text, second.text, third.text) == (
        PASSAGE,
        "",
        "Café first.\nAnd last.",
    )
    assert [later_text[start:end] for start, end in third.removed_spans] == [PASSAGE]
    assert third.n_removed_chars == len(PASSAGE)


def test_keeps_repeated_short_phrases_but_deduplicates_long_sentence(spark):
    phrases = " Yes.  Thank you. Goodbye.\n\n"
    sentence = generate_text("long", 1, length=55)
    assert cleaned(spark, [phrases, sentence] * 2) == [phrases, sentence, phrases, ""]


@pytest.mark.parametrize("sentence_words", [7, 24, 45, 1_000])
def test_removes_long_passage_at_any_offset_and_preserves_surrounding_text(
    spark, sentence_words
):
    source = generate_text(
        "source", 3_000 // sentence_words + 1, length=sentence_words
    ).split()
    passages = [source[150 * n + n : 150 * n + 51 + 4 * n] for n in range(19)]
    contexts = [words(f"host {n}", 20, "de") for n in range(19)]
    texts = [
        " ".join(context[:9] + passage + context[9:])
        for context, passage in zip(contexts, passages)
    ]
    original, *deduplicated = cleaned(spark, [" ".join(source), *texts])
    assert original.split() == source
    for context, remaining in zip(contexts, map(str.split, deduplicated), strict=True):
        assert (
            remaining[:9] + remaining[-11:] == context
            and len(remaining) <= len(context) + 30
        )


def test_query_removes_long_passages_seen_in_earlier_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    seen = set()
    num_docs_with_duplicates = 0
    before = rows(corpus.documents(spark, data_dir), "doc_id", "text")
    after = rows(queries.texts_without_repeats(spark, data_dir), "doc_id", "text")
    for (_, text), (_, cleaned_text) in zip(before, after, strict=True):
        assert seen.isdisjoint(map(hash, sentence_ngrams(cleaned_text, 51)))
        passage_hashes = set(map(hash, sentence_ngrams(text, 51)))
        num_docs_with_duplicates += not seen.isdisjoint(passage_hashes)
        seen |= passage_hashes
    assert num_docs_with_duplicates > 50


def test_preserves_sentences_with_common_prefix_after_duplicate_passage(spark):
    endings = [f"It was then {generate_text(n, 1).lower()}" for n in range(40)]
    texts = [
        f"{generate_text(f'shared {n // 2}', 7)} {ending}"
        for n, ending in enumerate(endings)
    ]
    assert cleaned(spark, texts)[1::2] == endings[1::2]


def test_repeated_word_keeps_only_first_occurrence_and_tail_after_last_window(spark):
    assert cleaned(spark, [" ".join(["again"] * 200_000)]) == [
        " ".join(["again"] * (1 + 11))
    ]


def test_deduplicates_passages_within_long_document(spark):
    assert cleaned(spark, [" ".join([PASSAGE] * 5_000)]) == [PASSAGE]


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    texts = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (1, "Other."),
        (2, None),
        (3, ""),
    ]
    assert cleaned(spark, texts) == [
        "",
        *sorted([PASSAGE, PASSAGE, "Other."]),
        None,
        "",
    ]
    assert cleaned(spark, []) == []


def test_preserves_extra_columns(spark):
    result_df = remove_repeated_spans(
        with_clashing_columns(documents(spark, [PASSAGE] * 2), "removed_spans")
    )
    assert_clashing_columns_preserved(result_df)
    assert values(result_df, "n_removed_chars") == [0, len(PASSAGE)]
