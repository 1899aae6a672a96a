from datetime import date

import pytest

from requestlake.catalog import all_queries
from requestlake.cli import main
from requestlake.errors import EmptyBatchError
from requestlake.plans import extract
from requestlake.plans.digest import DIGEST
from requestlake.streaming.live_tables import WARD_STATUS_COUNTS
from tests.support import frame, record, rows


def test_end_to_end_from_backfill_to_outage_recovery(spark, lake, tmp_path, capsys):
    def run_command(command, as_of, source_records, *extra_args):
        source = str(tmp_path / f"portal-{command}")
        frame(spark, source_records).write.parquet(source)
        main(
            [
                command,
                "--root",
                lake.root.path,
                "--source",
                source,
                "--as-of",
                as_of,
                *extra_args,
            ]
        )

    closed_record = record("A", "2025-05-01T10:00:00.000", status="Completed")
    missed_record = record("B", "2025-05-02", created_date="2025-05-02", status="Open")
    run_command("backfill", "2025-05-01T08:00", [record("A", status="Open")])
    run_command("daily", "2025-05-02T08:00", [closed_record], "--look-back", "1")
    main(["status", "--root", lake.root.path, "--as-of", "2025-05-02T09:00"])
    assert "|1|done|done|done|done|done|" in capsys.readouterr().out.replace(" ", "")
    run_command(
        "catch-up",
        "2025-05-05T08:00",
        [closed_record, missed_record],
        "--last-loaded",
        "2025-05-01",
    )
    for command in ("repair", "compact", "silver", "gold", "keep counts", "unused"):
        main([*command.split(), "--root", lake.root.path])

    digest_df = lake.report(date(2025, 5, 1)).read_table(DIGEST)
    assert rows(digest_df, "section", "value") == [("new", 0), ("updated", 1)]
    assert rows(lake.gold.read_table("resolution_rate")) == [
        ("Completed", 1, 50),
        ("Open", 1, 50),
    ]
    assert capsys.readouterr().out.count("/silver/data/") == 2
    live_counts_df = lake.stream("counts").read_table(WARD_STATUS_COUNTS)
    assert rows(live_counts_df, "status", "request_count") == [
        ("Completed", 1),
        ("Open", 1),
    ]


def test_extract_passes_headers_and_limits_to_http_source(lake, tmp_path, monkeypatch):
    # The URL and token are dummy test values.
    url = "https://portal.example/requests.json"
    headers_path = tmp_path / "headers.json"
    calls = []
    headers_path.write_text('{"X-Token": "not-a-secret"}')
    monkeypatch.setattr(extract, "extract_daily", lambda *args: calls.append(args))
    options = ["--headers", str(headers_path), "--readers", "3", "--look-back", "2"]
    main(
        [
            "extract",
            "--root",
            lake.root.path,
            "--source",
            url,
            "--as-of",
            "2025-05-02",
            *options,
        ]
    )
    ((_, source, day, look_back),) = calls
    assert source.client.headers == {"X-Token": "not-a-secret"}
    assert (source.limits.readers, day, look_back) == (3, date(2025, 5, 1), 2)
    assert "not-a-secret" not in repr(source)


def test_quality_check_failure_propagates_to_caller(lake):
    with pytest.raises(EmptyBatchError):
        main(["load", "--root", lake.root.path])


def test_lists_queries_with_descriptions_and_saves_results(
    spark, test_data, tmp_path, capsys
):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert all(query.__doc__ for query in all_queries().values())

    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "requests_by_ward",
            "--data",
            str(test_data / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).columns == ["ward", "request_count"]
