import pytest

from requestlake.operators import skew
from requestlake.session import create_literal_df
from tests.support import get_executed_plan, rows

SKEWED_KEYS = ["hot"] * 40 + [None] * 9 + ["warm"] * 4 + ["cold"]


@pytest.fixture
def facts(spark):
    return create_literal_df(spark, enumerate(SKEWED_KEYS), "n int, key string")


def test_hot_keys_from_counts_match_direct_detection(facts, as_if_large):
    hot_keys = skew.hot_among(facts.groupBy("key").count(), ["key"], "count")
    assert hot_keys == skew.hot_keys(facts, ["key"]) and len(hot_keys) == 2


def test_skew_join_salts_provided_hot_keys_without_running_detection(
    facts, as_if_large, monkeypatch
):
    counts_df = facts.groupBy("key").count()
    hot_keys = skew.hot_among(counts_df, ["key"], "count")
    monkeypatch.setattr(
        skew, "hot_keys", lambda *_: pytest.fail("the facts were probed")
    )
    joined_df = skew.skew_join(facts, counts_df, ["key"], "left", lambda: hot_keys)
    assert rows(joined_df) == rows(facts.join(counts_df, "key", "left"))
    assert "_lane" in get_executed_plan(joined_df)
