import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.made_up import make_edge_case_tables, write_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The same plans run on several datasets, and compiling them dominates the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        # Print plans in full. Truncation can hide a filter once column IDs get long.
        .config("spark.sql.maxMetadataStringLength", "1000")
        # This time zone has a DST gap on 2024-03-10, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def session_and_data(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Provide the sample tables, or small edge-case tables processed across many partitions."""
    session_fixture = "spark" if request.param == "sample" else "spread_spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )


@pytest.fixture(scope="session")
def side_by_side(request: pytest.FixtureRequest, spark: SparkSession):
    """Return a function that runs a check concurrently for all selected cases of a test.

    Query planning dominates on small tables, so this is much faster than running serially. The
    function returns the completed futures keyed by case ID.
    """
    # Make the session's first `foreachBatch` call up front, because it is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    def run_cases(test: Callable, check: Callable) -> dict[str, Future]:
        cases = [
            item.callspec for item in request.session.items if item.function is test
        ]
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {case.id: pool.submit(check, **case.params) for case in cases}

    return run_cases


@pytest.fixture
def stop_during_write():
    """Return a context manager that fails a job just before its write to a table is committed."""

    @contextmanager
    def inject_write_failure(table: str) -> Iterator[None]:
        def make_failing_write(write):
            def write_then_fail(writer, path, **options):
                write(writer, path, **options)
                if f"/{table}/" in path:
                    Path(path, "_SUCCESS").unlink(missing_ok=True)
                    raise InterruptedError("The job was stopped.")

            return write_then_fail

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="was stopped"
        ):
            patch.setattr(
                DataFrameWriter, "parquet", make_failing_write(DataFrameWriter.parquet)
            )
            patch.setattr(
                DataFrameWriter, "csv", make_failing_write(DataFrameWriter.csv)
            )
            yield

    return inject_write_failure


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
