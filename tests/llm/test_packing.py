from collections import defaultdict
from itertools import chain, combinations

import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from requestlake.llm import corpus, packing, queries
from requestlake.llm.packing import (
    BatchShape,
    optimal_bucket_boundaries,
    pack_documents,
    padded_batches,
)
from requestlake.llm.tokenizer import Tokenizer
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import rows

SHAPE = BatchShape(max_length=64, buckets=3, token_budget=200)

# Byte-level vocabulary, so a text's token IDs equal its UTF-8 bytes.
BYTE_TOKENIZER = Tokenizer({bytes([n]): n for n in range(256)})


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * (min(x for x in boundaries if x >= size) - size)
        for size, count in histogram.items()
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9))
def test_bucket_boundaries_minimize_padding(histogram):
    *shorter_lengths, max_length = sorted(histogram)
    for num_buckets in (1, 2, 4):
        candidates = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        min_padding = min(
            padding(histogram, [*candidate, max_length]) for candidate in candidates
        )
        boundaries = optimal_bucket_boundaries(histogram, num_buckets)
        assert (
            len(boundaries) <= num_buckets
            and padding(histogram, boundaries) == min_padding
        )


def test_batches_fill_token_budget_and_round_trip(spark):
    texts = [generate_text(n, 1, length=n % 23) for n in range(120)]
    packed_df = pack_documents(
        documents(spark, texts), BYTE_TOKENIZER, SHAPE, with_ids=True
    )
    batches = {
        row.batch_id: row for row in padded_batches(packed_df, pad_id=-1).collect()
    }
    assert sorted(batches) == list(range(len(batches)))

    shapes = [
        (len(batch.input_ids), *set(map(len, batch.input_ids)))
        for batch in batches.values()
    ]
    assert all(count * width <= SHAPE.token_budget for count, width in shapes)
    assert (
        sum((count + 1) * width <= SHAPE.token_budget for count, width in shapes) <= 3
    )
    assert len({width for _, width in shapes}) == 3

    tokens_by_doc = defaultdict(list)
    for doc_id, first_token, batch_id, slot in rows(
        packed_df, "doc_id", "first_token", "batch_id", "slot"
    ):
        assert (batches[batch_id].doc_ids[slot], len(tokens_by_doc[doc_id])) == (
            doc_id,
            first_token,
        )
        tokens_by_doc[doc_id] += batches[batch_id].input_ids[slot][
            : batches[batch_id].lengths[slot]
        ]
    assert list(tokens_by_doc.values()) == [
        [*text.encode(), BYTE_TOKENIZER.end_of_text] for text in texts
    ]


def test_packing_is_independent_of_partitioning_and_slice_size(spark, monkeypatch):
    docs_df = documents(spark, ["x" * (n % 90) for n in range(300)])
    expected = rows(pack_documents(docs_df.coalesce(1), BYTE_TOKENIZER, SHAPE))
    monkeypatch.setattr(packing, "SLICE_ROWS", 2)
    assert (
        rows(pack_documents(docs_df.repartition(5), BYTE_TOKENIZER, SHAPE)) == expected
    )


def test_handles_nulls_duplicates_clashing_columns_and_empty_input(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (None, "ab"), (3, "c"), (3, "c")])
    packed_df = pack_documents(
        with_clashing_columns(docs_df, "bucket", "n_tokens"), BYTE_TOKENIZER, SHAPE
    )
    assert rows(packed_df, "doc_id", "n_tokens") == [
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 2),
        (3, 2),
    ]
    assert len(set(rows(packed_df, "batch_id", "slot"))) == 5
    assert rows(pack_documents(documents(spark, []), BYTE_TOKENIZER, SHAPE)) == []


def test_chunked_encoding_matches_whole_text_encoding():
    tokenizer = Tokenizer.load()
    reference = tiktoken.Encoding(
        "whole",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    encode = tokenizer.encoder()
    text = "".join(
        f"{generate_text(n, 2, 'de')} it's{' ' * (n % 4)}\n" for n in range(1_500)
    )
    assert list(chain(*encode(text))) == [
        *reference.encode_ordinary(text),
        tokenizer.end_of_text,
    ]
    long_runs = "a" * 40_000 + " " * 40_000
    assert reference.decode(list(chain(*encode(long_runs)))[:-1]) == long_runs


def test_query_packs_all_tokens_with_low_padding_overhead(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    encode = Tokenizer.load().encoder()
    texts = rows(corpus.documents(spark, data_dir), "text")
    packed_df = queries.training_batches(spark, data_dir)
    total_tokens, total_padding = packed_df.selectExpr(
        "sum(n_tokens)", "sum(padding)"
    ).first()
    assert total_tokens == sum(len(ids) for (text,) in texts for ids in encode(text))
    assert total_padding < 0.08 * total_tokens
