"""Check that corpus operators return the same result when Spark recomputes lost shuffle output."""

from collections import Counter
from datetime import datetime

import pytest

from requestlake.llm import warc
from requestlake.llm.decontamination import decontaminate
from requestlake.llm.jaccard import drop_near_duplicates
from requestlake.llm.packing import BatchShape, pack_documents
from requestlake.llm.sentence_spans import remove_repeated_spans
from requestlake.llm.tokenizer import Tokenizer
from requestlake.llm.url_filter import filter_urls
from requestlake.session import create_literal_df
from requestlake.storage.scratch import materialize, create_scratch_folder
from tests.llm.support import documents, generate_text
from tests.test_lost_executors import lose_every_other_shuffle_file, next_shuffle_id


def as_pages(docs):
    url_expr = "'https://site.example/' || doc_id AS url"
    return docs.selectExpr("doc_id AS page_id", url_expr, "text AS html")


def without_leaks(docs):
    benchmark = docs.filter("doc_id < 4").withColumnRenamed("doc_id", "item_id")
    return decontaminate(docs, benchmark, shard_bytes=400)


def archived(docs):
    archive_dir = create_scratch_folder(docs.sparkSession, "archive").path
    warc.write_archive(as_pages(docs), archive_dir, datetime(2025, 5, 21))
    return warc.read_pages(docs.sparkSession, archive_dir)


def judged(docs):
    rules = create_literal_df(
        docs.sparkSession, [], "host string, path string, verdict string"
    )
    return filter_urls(as_pages(docs), as_pages(docs.filter("doc_id < 9")), rules)


OPERATORS = {
    "spans": remove_repeated_spans,
    "near copies": drop_near_duplicates,
    "leaks": without_leaks,
    "batches": lambda docs: pack_documents(
        docs, Tokenizer.load(), BatchShape(64, 4, 256)
    ),
    "archive": archived,
    "urls": judged,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_file_loss(spark, as_if_large, name):
    texts = [
        (doc_id, generate_text(doc_id % 25, 5)) for n in range(40) for doc_id in (0, n)
    ]
    result = OPERATORS[name](materialize(documents(spark, texts)))
    first_shuffle_id = next_shuffle_id(spark)
    expected = Counter(map(repr, result.collect()))

    assert lose_every_other_shuffle_file(spark, after=first_shuffle_id) > 0
    assert Counter(map(repr, result.collect())) == expected
