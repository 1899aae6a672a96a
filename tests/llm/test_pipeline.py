import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from requestlake.llm.tokenizer import Tokenizer
from requestlake.session import create_literal_df
from requestlake.storage.location import Location
from requestlake.storage.tables import Layer
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import rows, values

CLEAN = {n: generate_text(n, 12) for n in range(40)}
PASSAGE = generate_text("passage", 7)
ITEM = generate_text("item", 2)

# Synthetic low-quality documents: uppercase words separated by exclamation marks.
JUNK = {100 + n: "!! ".join(words(n, 60)).upper() for n in range(20)}

PLANTED = {
    200: CLEAN[0],
    201: CLEAN[1] + " Extra.",
    202: f"{generate_text('a', 9)}\n{PASSAGE}",
    203: f"{generate_text('b', 9)}\n{PASSAGE}",
    204: f"{generate_text('c', 9)}\n{ITEM.rstrip('.')}",
    205: PASSAGE,
}


def write_corpus(spark, data_dir, texts: dict) -> str:
    docs_df = documents(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    labels = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK] if doc_id % 4
    ]
    tables = {
        "documents": with_clashing_columns(
            docs_df, "score", "predicted", "items", "document"
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    expected = CLEAN | JUNK | PLANTED
    data_dir = write_corpus(spark, tmp_path, expected)
    corpus_pipeline.main(
        ["--data", data_dir, "--output", str(tmp_path / "stages"), "--token-ids"]
    )
    output = Layer(Location.of(spark, str(tmp_path / "stages")))
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    changes_by_stage = [
        dict.fromkeys(JUNK),
        dict.fromkeys([200, 201]),
        {203: generate_text("b", 9), 205: None},
        {204: generate_text("c", 9)},
    ]
    for (name, _), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        stage_df = output.read_table(name)
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert stage_df.dtypes == input_df.dtypes
        assert rows(stage_df, "doc_id", "text", "n_chars") == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]
    assert_clashing_columns_preserved(stage_df)
    assert values(output.read_table("packing"), "doc_id") == list(expected)
    slots_df = output.read_table("padded_batches").selectExpr(
        "batch_id", "posexplode(doc_ids)"
    )
    assert rows(slots_df) == rows(
        output.read_table("packing"), "batch_id", "slot", "doc_id"
    )

    release_number = output.current().number
    corpus_pipeline.write_stage_tables(spark, data_dir, output)
    assert output.current().number == release_number


@pytest.mark.parametrize(
    "texts", [{}, {1000: None, 1001: "", None: "No id."}], ids=["none", "odd"]
)
def test_unlabelled_corpus_retains_all_documents(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert set(values(packed_df, "doc_id")) == set(texts)


def test_batches_contain_all_tokens_and_padding(spark, tmp_path):
    texts = CLEAN | {50: generate_text("long", 400), 51: "", 52: None}
    packed_df = corpus_pipeline.pack_into_batches(
        spark, documents(spark, texts.items()), tmp_path
    )
    tokenizer = Tokenizer.load()
    tokens_by_doc = {}
    batch_widths = {}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert len(row.input_ids) == batch_widths.setdefault(
            row.batch_id, row.padded_length
        )
        assert row.input_ids[row.n_tokens :] == [tokenizer.end_of_text] * row.padding
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.input_ids[: row.n_tokens])
    encode = tokenizer.encoder()
    assert tokens_by_doc == {
        doc_id: sum(encode(text), []) for doc_id, text in texts.items()
    }
    assert all(packed_df.agg(F.max("piece"), F.max("padding")).first())


def test_resume_rebuilds_batches_missing_token_ids(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN)
    output = Layer(Location.of(spark, str(tmp_path / "stages")))
    cleaned_table = output.stage("cleaned", documents(spark, CLEAN.items()))
    output.publish({name: cleaned_table for name, _ in corpus_pipeline.STAGES[:-1]})
    output.replace_table("packing", cleaned_table.read().select("doc_id"))
    corpus_pipeline.write_stage_tables(spark, data_dir, output)
    rebuilt_df = output.read_table("packing").filter("size(input_ids) = padded_length")
    assert values(rebuilt_df, "doc_id") == list(CLEAN)
