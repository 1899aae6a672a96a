import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from requestlake.llm import queries
from requestlake.llm.decontamination import MatchThresholds, decontaminate
from requestlake.llm.suffix_automaton import SuffixAutomaton
from requestlake.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table, get_executed_plan, rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def items(spark, pairs):
    return create_literal_df(spark, pairs, "item_id long, text string")


def brute_force_contamination(
    text: str, benchmark: list[tuple], thresholds: MatchThresholds
) -> tuple:
    def tokenize(value: str) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", value.encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize(item_text)
        n = thresholds.window(len(item_words))
        ngrams = [
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        ]
        for i in range(len(words)):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@given(st.lists(st.binary(max_size=12), max_size=5), st.binary(max_size=25))
def test_suffix_automaton_finds_longest_match_at_every_position(sequences, stream):
    sequences, stream = [bytes(b % 3 for b in s) for s in sequences], bytes(
        b % 3 for b in stream
    )
    match_lengths = [
        length for _, length in SuffixAutomaton(sequences).longest_matches(stream)
    ]
    joined_sequences = b"|".join(sequences)
    assert match_lengths == [
        max(n for n in range(end + 1) if stream[end - n : end] in joined_sequences)
        for end in range(1, len(stream) + 1)
    ]


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (MatchThresholds(5), 2**20),
        (MatchThresholds(6, 0.5), 2**20),
        (MatchThresholds(5), 300),
    ],
)
def test_matches_brute_force_on_random_texts(spark, limits, shard_bytes):
    rng = random.Random(2)

    def generate_random_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "c7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    benchmark = [
        (n % 17, generate_random_text(rng.randint(3, 14))) for n in range(20)
    ] + [(50, "?!"), (51, "z")]
    texts = [generate_random_text(n % 40) + "z" * (n % 7 == 0) for n in range(150)]
    result = decontaminate(
        documents(spark, texts), items(spark, benchmark), limits, shard_bytes
    )
    actual = [row[1:] for row in rows(result, "doc_id", "n_words", "n_hit", "items")]
    assert actual == [
        brute_force_contamination(text, benchmark, limits) for text in texts
    ]


def test_query_matches_reference_sql_without_shuffle(spark, test_data):
    result = queries.benchmark_leaks(spark, str(test_data / "sf0.01"))
    assert_same_table(
        result.toArrow(), run_sql("benchmark_leaks", test_data / "sf0.01")
    )
    assert not result.filter("contaminated").isEmpty()
    assert "Exchange" not in get_executed_plan(result)


def test_removes_contaminated_span_but_keeps_match_below_threshold(spark):
    nine_words = BENCHMARK_ITEM.rpartition(" ten")[0]
    texts = [
        f"Café: {BENCHMARK_ITEM.upper()} and more",
        nine_words,
        f"{generate_text(1, 20) * 2_000} {BENCHMARK_ITEM}",
    ]
    result = decontaminate(documents(spark, texts), items(spark, [(7, BENCHMARK_ITEM)]))
    contaminated_doc, clean_doc, long_doc = result.sort("doc_id").collect()
    assert (contaminated_doc.text, contaminated_doc.removed_spans) == (
        "Café: and more",
        [(6, 6 + len(BENCHMARK_ITEM))],
    )
    assert (clean_doc.text, clean_doc.n_hit, long_doc.n_hit) == (nine_words, 0, 11)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, BENCHMARK_ITEM.partition("six")).coalesce(1)
    assert (
        rows(decontaminate(docs, items(spark, [(7, BENCHMARK_ITEM)])), "n_hit")
        == [(0,)] * 3
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    docs = documents(spark, [(None, "x y"), (1, None), (2, ""), (3, "x"), (3, "x")])
    benchmark = items(spark, [(None, "y"), (1, None), (2, ""), (3, "x"), (3, "x")])
    assert rows(
        decontaminate(docs, benchmark), "doc_id", "text", "n_words", "n_hit", "items"
    ) == [
        (None, "", 2, 2, ["3"]),
        (1, None, 0, 0, []),
        (2, "", 0, 0, []),
        *[(3, "", 1, 1, ["3"])] * 2,
    ]
    assert rows(decontaminate(docs, items(spark, [])), "doc_id", "text") == rows(docs)
    assert rows(decontaminate(documents(spark, []), benchmark)) == []


@pytest.mark.parametrize("shard_bytes", [2**20, 40])
def test_preserves_extra_columns(spark, shard_bytes):
    docs = with_clashing_columns(documents(spark, [BENCHMARK_ITEM]), "items", "item_id")
    benchmark = with_clashing_columns(items(spark, [(1, BENCHMARK_ITEM)]), "doc_id")
    assert_clashing_columns_preserved(
        decontaminate(docs, benchmark, shard_bytes=shard_bytes)
    )
