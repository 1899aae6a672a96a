import pytest
from pyspark.sql.functions import avg, count, expr

from requestlake.llm import corpus, language, queries
from requestlake.llm.language import fit_language_model, identify_languages
from requestlake.session import create_literal_df
from tests.llm.support import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, values


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (lang, generate_text(n, 10, lang)) for lang in SYLLABLES for n in range(8)
    ]
    invalid_rows = [(None, "no language"), ("en", None), ("en", ""), ("xx", None)]
    return fit_language_model(
        create_literal_df(
            spark, training_rows + invalid_rows, "lang string, text string"
        )
    )


def run_language_identification(spark, model, *texts, **options):
    return (
        identify_languages(documents(spark, texts), model, **options)
        .sort("doc_id")
        .collect()
    )


def test_predicts_language_of_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labeled_docs = corpus.documents(spark, data_dir)
    predictions = queries.document_languages(spark, data_dir).join(
        labeled_docs, "doc_id"
    )
    accuracy_expr = avg(expr("int(lang = lang_pred)"))
    held_out_fraction, accuracy = (
        predictions.filter("held_out")
        .select(count("*") / predictions.count(), accuracy_expr)
        .first()
    )
    assert 0.15 < held_out_fraction < 0.25 and accuracy > 0.98


def test_estimates_language_proportions_in_mixed_text(spark, model):
    english = generate_text("a", 30)
    german = generate_text("b", 10, "de")
    (prediction,) = run_language_identification(spark, model, f"{english}\n{german}")
    german_share = len(german.encode()) / len(f"{english} {german}".encode())
    assert [lang for lang, _ in prediction.languages] == ["en", "de"]
    assert prediction.languages[1].share == pytest.approx(german_share, abs=0.03)
    assert prediction.score == pytest.approx(1 - german_share, abs=0.03)


def test_penalty_controls_secondary_language_detection(spark, model):
    text = f"{generate_text('a', 30)} {generate_text('b', 1, 'es')}"
    assert len(run_language_identification(spark, model, text)[0].languages) == 2
    assert (
        len(run_language_identification(spark, model, text, penalty=500)[0].languages)
        == 1
    )
    assert (
        len(
            run_language_identification(
                spark, model, generate_text("a", 30), penalty=0
            )[0].languages
        )
        == 1
    )


def test_weights_start_and_end_of_long_text_equally(spark, model):
    (prediction,) = run_language_identification(
        spark,
        model,
        generate_text("a", 100) * 100 + generate_text("b", 100, "es") * 150,
    )
    assert [lang for lang, _ in prediction.languages] == ["es", "en"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = run_language_identification(
        spark, model, None, "", " 12 ½ 🚧 !", "字", "SCHÜTZ"
    )
    assert [tuple(row[2:]) for row in predictions[:3]] == [("und", 0.0, [])] * 3
    assert predictions[3].lang_pred in SYLLABLES and predictions[3].score < 0.5
    assert predictions[4].lang_pred == "de"


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    docs = documents(
        spark, [(None, "os th"), (1, generate_text(1, 3, "de")), (None, "os th")]
    ).coalesce(1)
    first, second, _ = rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert first == second


def test_preserves_extra_columns_and_overwrites_output_columns(spark, model):
    result = identify_languages(
        with_clashing_columns(documents(spark, ["thon"]), "score"), model
    )
    assert_clashing_columns_preserved(result)
    assert dict(result.dtypes)["score"] == "double"


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(
        create_literal_df(spark, [], "lang string, text string")
    )
    assert values(
        identify_languages(documents(spark, ["thon"]), empty_model), "lang_pred"
    ) == ["und"]
    assert run_language_identification(spark, model) == []


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            create_literal_df(
                spark, [("a", "x"), ("b", "x")], "lang string, text string"
            )
        )
