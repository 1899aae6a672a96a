import random
from itertools import combinations

import pytest

from requestlake.llm import jaccard, queries, shingles
from requestlake.llm.components import connected_components
from requestlake.llm.jaccard import (
    Similarity,
    choose_prefix_boundary,
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from requestlake.session import create_literal_df
from requestlake.storage.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    run_sql,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_table, rows, values


def shingle_set(text: str, width: int) -> frozenset:
    tokens = text.encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], similarity: Similarity
) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= similarity.ratio * len(sets[a] | sets[b])
    ]


def connected_component_labels(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate clusters of varying text length by randomly editing earlier texts."""
    rng, texts = random.Random(3), []
    for cluster_id, length in enumerate([1, 4, 6, 8, 9, 12, 20, 30, 60, 60, 150, 400]):
        variants = [words(cluster_id, length)]
        for _ in range(14):
            edited = list(rng.choice(variants))
            start = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edit_length = rng.randint(0, 1 + length // 12)
            edited[start : start + rng.randint(0, edit_length)] = words(
                rng.random(), edit_length
            )
            variants.append(edited)
        texts += [rng.choice([" ", "\n\t"]).join(variant) for variant in variants]
    rng.shuffle(texts)
    return texts + [texts[0].upper()]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(boundary=0), Similarity(boundary=9), Similarity(0.6, 2, boundary=512)],
    ids=["all large", "mixed", "all small"],
)
def test_links_match_brute_force_on_both_sides_of_prefix_boundary(spark, similarity):
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    canonical_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    expected = [
        link
        for link in brute_force_similar_pairs(sets, similarity)
        if {*link[:2]} <= set(canonical_ids)
    ]
    links, members = jaccard_links(documents(spark, texts), similarity)
    assert rows(links) == expected and len(expected) > 100
    assert rows(members) == list(enumerate(canonical_ids))


def test_groups_match_brute_force_with_large_table_plans(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(jaccard, "_LANE_ENTRIES", 2)
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text, 5) for text in texts]
    labels = connected_component_labels(
        len(sets), brute_force_similar_pairs(sets, Similarity())
    )
    actual = jaccard_groups(documents(spark, texts), Similarity(boundary=6))
    assert rows(actual) == [(n, len(sets[n]), labels[n]) for n in range(len(sets))]


def test_query_matches_reference_sql(spark, test_data):
    result = queries.near_duplicate_groups(spark, str(test_data / "sf0.01")).toArrow()
    assert_same_table(result, run_sql("near_duplicate_groups", test_data / "sf0.01"))


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._JaccardJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._JaccardJoin, "verified", count_and_verify)
    base = words("base", 200)
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(1_000)
    ]
    assert set(values(jaccard_groups(documents(spark, texts)), "component_id")) == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_handles_nulls_duplicate_ids_long_texts_and_extra_columns(spark):
    long_text = " ".join(f"w{n}" for n in range(200_004))
    texts = [
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
        (5, "a b"),
        (5, "a b"),
        (None, "A  B"),
    ]
    texts += [
        (None, "alone"),
        (6, "a b"),
        (6, "other"),
        (7, long_text),
        (8, long_text + " more"),
    ]
    docs = with_clashing_columns(documents(spark, texts), "component_id", "variant")
    assert rows(jaccard_groups(docs)) == [
        (None, 1, None),
        (None, 1, 5),
        *[(n, 0, n) for n in (1, 2, 3, 4)],
        *[(5, 1, 5), (5, 1, 5), (6, 1, 5), (6, 1, 6), (7, 200_000, 7), (8, 200_001, 7)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, values(deduplicated, "doc_id")) == (
        docs.columns,
        [None, 1, 2, 3, 4, 5, 5, 6, 7],
    )
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert rows(jaccard_groups(documents(spark, []))) == []


def test_prefix_boundary_increases_only_while_subsets_cost_less_than_posting_lists(
    spark,
):
    def get_boundary(*prefixes):
        return choose_prefix_boundary(
            create_literal_df(spark, zip(prefixes), "frequencies array<int>")
        )

    assert get_boundary([2] * 3, [2] * 100) == 0
    assert get_boundary([2, 2, 5_000], [2] * 9 + [50_000], [2] * 100) == 10
    assert get_boundary([10**9] * 4, [10**9] * 100) == 4


def test_long_path_with_random_node_ids_forms_one_component(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = create_literal_df(
        spark, [*zip(path, path[1:]), (900, 901), (7, 7)], "a long, b long"
    )
    actual = rows(connected_components(edges, materialize))
    assert actual == [(node, 0) for node in range(1, 200)] + [(901, 900)]
