"""Queries that run the corpus operators on a corpus directory with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from requestlake.llm import corpus, warc
from requestlake.llm.decontamination import decontaminate
from requestlake.llm.jaccard import jaccard_groups
from requestlake.llm.language import fit_language_model, identify_languages
from requestlake.llm.packing import pack_documents
from requestlake.llm.quality import fit_quality_model, score_quality
from requestlake.llm.sentence_spans import remove_repeated_spans
from requestlake.llm.site_templates import extract_main_text
from requestlake.llm.tokenizer import Tokenizer
from requestlake.storage.scratch import create_scratch_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. One fifth is `held_out` of training for evaluation."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into sequences and assign each a length bucket, batch and slot."""
    return pack_documents(_load_documents(spark, data_dir), Tokenizer.load())


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_spans(_load_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_chars", "removed_spans")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = extract_main_text(
        corpus.repartition_for_parallelism(corpus.pages(spark, data_dir))
    )
    return extracted.select("page_id", "url", "text", "n_chars", "n_template_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory and read back the records."""
    archive_dir = create_scratch_folder(spark, "archive").path
    warc.write_archive(corpus.pages(spark, data_dir), archive_dir, datetime.now(UTC))
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in the `held_out` third are excluded from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(docs, corpus.labels(spark, data_dir).filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched word count and benchmark items."""
    contamination = decontaminate(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_groups(corpus.documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.repartition_for_parallelism(corpus.documents(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
