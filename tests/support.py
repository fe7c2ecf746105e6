"""Shared test helpers for small raw tables, DuckDB views and row comparison."""

import json
import math
import os
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from tempfile import mkdtemp
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import DATA_COLUMNS
from chartlake.plans.specs import get_spec_sql, with_shared_tables
from chartlake.sources.feeds import (
    ARRIVAL_EVENTS,
    BRONZE_FILES,
    JSON_PAYLOADS,
    RECOVERY_RUNS,
)
from chartlake.sources.folders import Folder

_TIMESTAMP_TYPE = pa.timestamp("us")
ARROW_SCHEMAS = {
    **{
        entity: pa.schema(
            [
                *((name, pa.string()) for name in (*columns, "source_file")),
                ("landed_at", _TIMESTAMP_TYPE),
            ]
        )
        for entity, columns in DATA_COLUMNS.items()
    },
    BRONZE_FILES: pa.schema(
        [
            ("file_key", pa.string()),
            ("landed_at", _TIMESTAMP_TYPE),
            ("content", pa.string()),
        ]
    ),
    ARRIVAL_EVENTS: pa.schema(
        [
            ("event_id", pa.int64()),
            ("event_time", _TIMESTAMP_TYPE),
            (
                "records",
                pa.list_(
                    pa.struct([("bucket", pa.string()), ("object_key", pa.string())])
                ),
            ),
        ]
    ),
    JSON_PAYLOADS: pa.schema(
        [
            ("payload_id", pa.int64()),
            ("received_at", _TIMESTAMP_TYPE),
            ("payload", pa.string()),
        ]
    ),
    RECOVERY_RUNS: pa.schema(
        [
            ("run_id", pa.int64()),
            ("started_at", _TIMESTAMP_TYPE),
            ("finished_at", _TIMESTAMP_TYPE),
            ("status", pa.string()),
            ("entities", pa.list_(pa.string())),
        ]
    ),
}

_UPLOAD_DEFAULTS = {
    "source_file": "bronze/1_upload.csv",
    "landed_at": datetime(2023, 6, 1),
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def get_generated_data_dir(scale: str) -> str:
    """Return the directory of the generated tables for a scale factor such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to a folder. Omitted tables are empty, and omitted values without a default are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        rows = [{**_UPLOAD_DEFAULTS, **row} for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def deliver_incrementally(
    data_dir: str, folder: Path, cutoffs: Sequence[date], at_once: Sequence[str] = ()
) -> Iterator[str]:
    """Copy the raw tables to a folder in batches split at `cutoffs`, adding one file per table before each yield."""
    cutoff_times = [datetime(day.year, day.month, day.day) for day in cutoffs]
    for batch in range(len(cutoff_times) + 1):
        for name, schema in ARROW_SCHEMAS.items():
            time_col = next(
                field.name for field in schema if field.type == _TIMESTAMP_TYPE
            )
            rows = read_table(data_dir, name)
            batch_rows = [
                row
                for row in rows
                if batch
                == (0 if name in at_once else bisect_right(cutoff_times, row[time_col]))
            ]
            (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(batch_rows, schema),
                folder / f"{name}.parquet" / f"wave-{batch}.parquet",
            )
        yield str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "2GB"})
    for name in ARROW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that can reference the tables shared by the jobs' `.sql` files."""
    return connect_duckdb(data_dir).sql(with_shared_tables(sql)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_cells_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(job, result_df: DataFrame, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the output of the job's `.sql` file."""
    expected = connect_duckdb(data_dir).sql(get_spec_sql(job))
    expected_types = list(zip(expected.columns, map(str, expected.types)))
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
    ] == expected_types
    assert_same_rows(result_df.collect(), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_read(
    spark: SparkSession, tmp_dir: Path, action: Callable[[], object]
) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in collect_task_metrics(spark, tmp_dir, action)
    )


def collect_task_metrics(
    spark: SparkSession, tmp_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return its per-task metrics, captured in a dedicated event log."""
    sc = spark.sparkContext._jsc.sc()
    log_dir = Path(mkdtemp(dir=tmp_dir))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "action").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def crash_on_reaching(place: str) -> Iterator[None]:
    """Inject a failure before any commit to a path containing `place`, and assert that the block raises it."""
    original_move = Folder.move_to

    def move_or_crash(folder: Folder, target: Folder) -> None:
        if place in target.path:
            raise OSError("made-up crash")
        original_move(folder, target)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(
        OSError, match="made-up crash"
    ):
        yield


@contextmanager
def just_before(place: str, other_job: Callable[[], object]) -> Iterator[None]:
    """Run `other_job` to completion just before the block's first commit to a path containing `place`."""
    original_move = Folder.move_to
    pending = {"job": other_job}

    def run_job_then_move(folder: Folder, target: Folder) -> None:
        if place in target.path and (job := pending.pop("job", None)):
            job()
        original_move(folder, target)

    with patch.object(Folder, "move_to", run_job_then_move):
        yield
    assert not pending, f"nothing was committed at {place}"


def run_with_injected_failures(
    action: Callable[[], object], commits_per_run: int = 1
) -> int:
    """Retry an action until it succeeds, failing any commit beyond `commits_per_run`; return the failure count."""
    original_move = Folder.move_to
    remaining_commits = []

    def move_or_crash(folder: Folder, target: Folder) -> None:
        try:
            remaining_commits.pop()
        except IndexError:
            raise OSError("made-up crash") from None
        original_move(folder, target)

    with patch.object(Folder, "move_to", move_or_crash):
        for n_failures in range(50):
            remaining_commits[:] = range(commits_per_run)
            try:
                action()
                return n_failures
            except OSError as error:
                assert "made-up crash" in str(error)
    raise AssertionError("the action makes no progress")


def make_string_df(spark: SparkSession, columns: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame of string columns from space-separated column names and rows."""
    names = columns.split()
    arrays = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(arrays))


def data_files(folder: Path) -> dict[Path, int]:
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    visible_files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    )
    return {path.relative_to(folder): path.stat().st_mtime_ns for path in visible_files}


def _cells_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )
