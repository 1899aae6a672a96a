import numpy as np
import pytest
from pyspark.sql.functions import col

from requestlake.llm import corpus, quality, queries
from requestlake.llm.network import fit_temperature, fit_network
from requestlake.llm.quality import (
    fit_quality_model,
    score_quality,
    word_slots,
    word_vectors,
)
from requestlake.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import rows, values

LABELS_SCHEMA = "doc_id long, quality int"


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps for even seeds, repeated words for odd seeds."""
    if seed % 2:
        return " ".join(f"{word} " * 15 for word in words(seed, 4))
    return "!! ".join(words(seed, 40)).upper()


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(n, 6) for n in range(60)] + [
        make_junk_text(n) for n in range(60)
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (500, None)]
    )
    edge_cases = [(0, 1), (1, None), (None, 0), (999, 0), (500, 0)]
    return docs_df, create_literal_df(
        spark, [(n, int(n < 60)) for n in range(120)] + edge_cases, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    docs_df, labels_df = training
    return fit_quality_model(
        with_clashing_columns(docs_df, "quality", "draw"),
        with_clashing_columns(labels_df, "text"),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    accuracy, bias = (
        scored_df.join(corpus.labels(spark, data_dir), "doc_id")
        .selectExpr("avg(int(predicted = quality))", "avg(score - quality)")
        .first()
    )
    assert accuracy > 0.95 and abs(bias) < 0.05


def test_classifies_unseen_prose_and_junk(spark, model):
    docs_df = documents(
        spark, [generate_text("new", 5), make_junk_text(1000), make_junk_text(1001)]
    )
    assert rows(score_quality(docs_df, model), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_scores_long_text_without_truncation(spark, model):
    text = generate_text("start", 2_000) + f" {make_junk_text(2)}" * 5_000
    assert values(score_quality(documents(spark, [text]), model), "predicted") == [0]


def test_null_and_blank_texts_get_same_score(spark, model):
    (score,) = set(
        values(score_quality(documents(spark, [None, "", " \n"]), model), "score")
    )
    assert 0 <= score <= 1


def test_preserves_extra_columns(spark, model):
    assert_clashing_columns_preserved(
        score_quality(with_clashing_columns(documents(spark, ["a"]), "score"), model)
    )


def test_model_fitted_on_empty_data_accepts_all_documents(spark):
    model = fit_quality_model(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert rows(
        score_quality(documents(spark, ["a"]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert rows(score_quality(documents(spark, []), model)) == []


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    docs_df = documents(spark, ["the cat sat", "the dog sat", "ten green bottles"] * 3)
    vectors = word_vectors(docs_df.coalesce(1))
    cat, dog, green = vectors[word_slots([b"cat dog green"])[0]]
    assert cat @ dog > 0.35 > cat @ green
    assert np.array_equal(vectors, word_vectors(docs_df.repartition(4, col("doc_id"))))


def test_max_examples_limits_training_set_size(training, monkeypatch):
    monkeypatch.setattr(quality, "fit_network", lambda features, labels: len(labels))
    assert fit_quality_model(*training, max_examples=7).network == 7


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    predicted = (
        fit_network(features[:1_500], labels[:1_500]).probabilities(features[1_500:])
        >= 0.5
    )
    assert (predicted == labels[1_500:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
