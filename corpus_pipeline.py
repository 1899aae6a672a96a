"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous stage. `sf_dir` is the corpus directory, which also
contains the quality labels and the benchmark. Every stage except the last preserves its input
columns, regardless of their names, and all stages accept empty input.

The classifier scores null and empty texts like any others. If they pass, they are left unchanged
and packed as a single end-of-text token. Rows with the same id and text count as one document and
are kept or dropped together. Null ids rank last when breaking ties. Long texts are never truncated.

    python corpus_pipeline.py --data CORPUS --output FOLDER
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from requestlake.llm import corpus
from requestlake.llm.decontamination import decontaminate
from requestlake.llm.jaccard import drop_near_duplicates
from requestlake.llm.packing import pack_documents, pad_sequences, stack_batches
from requestlake.llm.quality import fit_quality_model, score_quality
from requestlake.llm.sentence_spans import remove_repeated_spans
from requestlake.llm.tokenizer import Tokenizer
from requestlake.session import start_session
from requestlake.storage.location import Location
from requestlake.storage.scratch import materialize, workspace
from requestlake.storage.tables import Layer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = fit_quality_model(docs, corpus.labels(spark, sf_dir))
    return _unpack_metadata(
        score_quality(_pack_metadata(docs), model).filter("predicted = 1")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents left without text."""
    return _with_cleaned_texts(remove_repeated_spans(_pack_metadata(docs)))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents left without text."""
    return _with_cleaned_texts(
        decontaminate(_pack_metadata(docs), corpus.benchmark(spark, sf_dir))
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training batches with one row per `batch_id` and `slot`, and tokens in `input_ids`.

    The first `n_tokens` ids belong to the document. End-of-text tokens pad it to the batch length.
    """
    tokenizer = Tokenizer.load()
    return pad_sequences(
        pack_documents(docs, tokenizer, with_ids=True), tokenizer.end_of_text
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = corpus.repartition_for_parallelism(corpus.documents(spark, sf_dir))
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def write_stage_tables(spark: SparkSession, sf_dir: str, output_layer: Layer) -> None:
    """Like `run`, but publish each result as a table named after its stage.

    Stages already in `output_layer` are skipped, so a failed run resumes where it stopped.
    A table with neither a `text` nor an `input_ids` column is treated as incomplete and rebuilt.
    """
    docs = corpus.repartition_for_parallelism(corpus.documents(spark, sf_dir))
    for name, stage in STAGES:
        existing = output_layer.current().tables.get(name)
        if existing is None or {"text", "input_ids"}.isdisjoint(existing.schema.names):
            output_layer.replace_table(name, stage(spark, docs, sf_dir))
        docs = output_layer.read_table(name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    parser.add_argument(
        "--token-ids", action="store_true", help="also write one row per batch"
    )
    args = parser.parse_args(argv)

    spark = start_session()
    output_layer = Layer(Location.of(spark, args.output))
    write_stage_tables(spark, args.data, output_layer)
    if args.token_ids:
        output_layer.replace_table(
            "padded_batches", stack_batches(output_layer.read_table(STAGES[-1][0]))
        )
    for name, table in output_layer.current().tables.items():
        print(f"{name}: {table.read().count()} rows in", *table.paths)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all non-text columns in a struct so operator output columns cannot overwrite them."""
    metadata = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", metadata.alias("document"))


def _unpack_metadata(df: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("text"))
    return df.select(document.alias("document")).select("document.*")


def _with_cleaned_texts(cleaned_df: DataFrame) -> DataFrame:
    """Update text and length, dropping documents that span removal left with no letter or digit."""
    is_modified = size("removed_spans") > 0
    valid_df = cleaned_df.filter(~is_modified | col("text").rlike(r"[\p{L}\p{N}]"))
    if "n_chars" in cleaned_df.schema["document"].dataType.names:
        n_chars = when(is_modified, length("text")).otherwise(col("document.n_chars"))
        valid_df = valid_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return _unpack_metadata(valid_df)


if __name__ == "__main__":
    main()
