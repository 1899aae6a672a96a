import os
from pathlib import Path

import pytest

from requestlake.operators import skew
from requestlake.plans.lake import Lake
from requestlake.session import start_session

pytest.register_assert_rewrite("tests.support")

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:+UseSerialGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, so favor fast JIT compilation over throughput.
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "10000",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "city lake"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans on small inputs: disable auto-broadcast and split hot keys."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
