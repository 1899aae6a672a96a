from requestlake.llm.__main__ import main
from requestlake.session import create_literal_df
from tests.llm.support import documents, pages, generate_text
from tests.support import rows, values

PAGES = [
    (1, "https://a.example/news", "<p>Same</p>"),
    (2, "https://a.example/offer?utm_source=mail", "<p>Same</p>"),
    (3, "https://shop.b.example/", "<p>Other</p>"),
]


def write_corpus_tables(data_dir, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def run(spark, tmp_path, *args: str):
    main([*args, "--output", str(tmp_path / "result")])
    return spark.read.parquet(str(tmp_path / "result"))


def test_query_command_writes_result_table(spark, tmp_path):
    item_text = generate_text("item", 2)
    data_dir = write_corpus_tables(
        tmp_path,
        documents=documents(
            spark,
            [
                generate_text("a", 9),
                f"{generate_text('c', 9)}\n{item_text.rstrip('.')}",
            ],
        ),
        benchmark=create_literal_df(
            spark, [(1, item_text)], "item_id long, text string"
        ),
    )
    leaks = run(spark, tmp_path, "benchmark_leaks", "--data", data_dir)
    assert values(leaks.filter("contaminated"), "doc_id") == [1]


def test_archive_and_restore_round_trip(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, pages=pages(spark, PAGES))
    archive_dir = str(tmp_path / "archive")
    main(["archive", "--data", data_dir, "--output", archive_dir])
    assert rows(run(spark, tmp_path, "restore", "--archive", archive_dir)) == PAGES


def test_url_verdicts_uses_blocklist_and_rules_from_data_dir(spark, tmp_path):
    rules = [("b.example", "/", "block")]
    data_dir = write_corpus_tables(
        tmp_path,
        pages=pages(spark, PAGES),
        blocklist=create_literal_df(
            spark, [("http://www.a.example/offer",)], "url string"
        ),
        url_rules=create_literal_df(
            spark, rules, "host string, path string, verdict string"
        ),
    )
    verdicts = run(spark, tmp_path, "url_verdicts", "--data", data_dir)
    assert rows(verdicts, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
        (3, "block"),
    ]


def test_changed_paragraphs_compares_two_snapshots(spark, tmp_path):
    old_dir = write_corpus_tables(
        tmp_path / "old", documents=documents(spark, ["a\nb", "c"])
    )
    new_dir = write_corpus_tables(
        tmp_path / "new", documents=documents(spark, ["a\nb", "c\nd"])
    )
    changes = run(
        spark, tmp_path, "changed_paragraphs", "--since", old_dir, "--data", new_dir
    )
    actual = changes.selectExpr("doc_id", "size(changes.added)", "changes.likeness")
    assert rows(actual) == [(0, 0, 1.0), (1, 1, 0.5)]
