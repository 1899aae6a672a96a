import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from requestlake.llm.text import iter_chunks, remove_ranges, merge_ranges, split_words

TEXTS = st.lists(st.text("aAb\0é \n\t", max_size=60).map(str.encode), max_size=6)


@given(TEXTS)
def test_split_words_matches_builtin_split_and_hashes_identify_words(texts):
    result = split_words(texts)
    words = [result.data[start:end] for start, end in zip(result.starts, result.ends)]
    words_per_text = [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ]
    assert words_per_text == [text.lower().split() for text in texts]
    hashes = result.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * n + b"y" + b"x" * (99 - n) for n in range(100)]
    assert len(set(split_words(variants).hashes().tolist())) == 100


def test_iter_chunks_preserves_order_and_does_not_split_long_text():
    column = pa.array([b"abc", None, b"d" * 50, b"e"])
    assert list(iter_chunks(column, size=5)) == [[b"abc", b""], [b"d" * 50], [b"e"]]


def test_merges_adjacent_and_overlapping_ranges():
    assert merge_ranges([[5, 6], [0, 2], [2, 3], [1, 2]]) == [[0, 3], [5, 6]]


def test_remove_ranges_keeps_one_separator_and_reports_code_point_offsets():
    text = "é one\ntwo three".encode()
    assert remove_ranges(text, [(3, 6)]) == (
        "é\ntwo three".encode(),
        [{"start": 2, "end": 5}],
    )
    assert remove_ranges(text, [(0, 2), (11, 16)])[0] == b"one\ntwo"
    assert remove_ranges(b" as it was \n", []) == (b" as it was \n", [])
