"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadbeat.catalog import prepend_shared_views

NAN, INF = math.nan, math.inf

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLOAT = pa.float32()
_DOUBLE = pa.float64()
_MOMENT = pa.timestamp("us", "UTC")

SCHEMAS = {
    "trajectories": {
        **{
            "name": _TEXT,
            "dn": _INT,
            "orig": _TEXT,
            "dest": _TEXT,
            "t": _LONG,
            "link": _TEXT,
        },
        **dict.fromkeys(("x", "s", "v"), _DOUBLE),
    },
    "trajectory_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
    "position_messages": {
        **dict.fromkeys(("msg_partition", "msg_offset"), _LONG),
        **{"broker_ts": _MOMENT, "value": pa.binary()},
    },
    "consumer_commits": {
        **{"group_id": _TEXT, "msg_partition": _LONG},
        **{"next_offset": _LONG, "committed_at": _MOMENT},
    },
    "raw_positions": {
        **{"doc_id": _LONG, "stored_at": _MOMENT},
        **dict.fromkeys(("name", "origin", "destination", "time", "link"), _TEXT),
        **dict.fromkeys(("position", "spacing", "speed"), _FLOAT),
    },
    "link_stats": {
        **{"doc_id": _LONG, "stored_at": _MOMENT, "time": _TEXT, "link": _TEXT},
        **{"vcount": _LONG, "vspeed": _DOUBLE},
    },
    "road_links": {
        **dict.fromkeys(("link", "from_node", "to_node"), _TEXT),
        **dict.fromkeys(("length", "free_flow_speed", "jam_density"), _DOUBLE),
        **dict.fromkeys(("number_of_lanes", "signal_group"), _INT),
    },
    "road_nodes": {
        "node": _TEXT,
        "x": _DOUBLE,
        "y": _DOUBLE,
        "signal_times": pa.list_(_INT),
    },
    "trip_demands": {
        **{"orig": _TEXT, "dest": _TEXT},
        **{"times": pa.struct({"start_t": _LONG, "end_t": _LONG}), "demand": _DOUBLE},
    },
    "report_requests": {"request_id": _LONG, "start_time": _TEXT, "end_time": _TEXT},
}

# One hour before a day and month boundary.
EPOCH = datetime(2024, 1, 31, 23)


def timestamp_at(seconds: int) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``EPOCH``."""
    return EPOCH + timedelta(seconds=seconds)


def timestamp_string_at(seconds: int) -> str:
    """Return the timestamp ``seconds`` after ``EPOCH``, formatted as ``dd/MM/yyyy HH:mm:ss``."""
    return f"{timestamp_at(seconds):%d/%m/%Y %H:%M:%S}"


def make_road_link(
    from_node: str, to_node: str, length: float = 500.0, signal_group: int | None = None
) -> tuple:
    """Build a ``road_links`` row whose link name is the two node names concatenated."""
    return (
        from_node + to_node,
        from_node,
        to_node,
        length,
        20.0,
        0.2,
        None,
        signal_group,
    )


def _to_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a table name or a DDL string."""
    if schema in SCHEMAS:
        return spark.createDataFrame(_to_arrow_table(pa.schema(SCHEMAS[schema]), rows))
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(StructType.fromDDL(schema)), rows)
    )


def append_rows(data_dir: str | Path, table: str, rows: Iterable[Sequence]) -> str:
    """Append rows to a table as a new Parquet file and return the data directory.

    File streams process files in modification time order, so each file's mtime is set to at
    least one second after the previous file's.
    """
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in table_dir.iterdir()]
    file = table_dir / f"part-{len(existing_mtimes)}.parquet"
    pq.write_table(_to_arrow_table(pa.schema(SCHEMAS[table]), rows), file)
    mtime = max(file.stat().st_mtime, max(existing_mtimes, default=0) + 1)
    os.utime(file, (mtime, mtime))
    return str(data_dir)


def read_table_rows(data_dir: str | Path, table: str) -> list[tuple]:
    """Read a table's rows from the data directory without Spark."""
    return _to_tuples(
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(SCHEMAS[table]))
    )


def as_messages(
    payloads: Iterable[str | bytes | None], first_offset: int = 0
) -> list[tuple]:
    """Build ``position_messages`` rows in a single partition, timestamped one second apart."""
    return [
        (
            0,
            offset,
            timestamp_at(offset),
            payload.encode() if isinstance(payload, str) else payload,
        )
        for offset, payload in enumerate(payloads, first_offset)
    ]


def position_payload(seconds: int, link: str = "A", speed: float | None = 4.0) -> str:
    """Build the JSON payload for a position recorded ``seconds`` after ``EPOCH``."""
    return json.dumps(
        {
            "name": "1",
            "time": timestamp_string_at(seconds),
            "link": link,
            "speed": speed,
        }
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def count_jobs_and_input_records(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return its Spark job count and input record count across all threads."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(context.statusStore().lastStageAttempt, stage_ids)
    return len(job_ids), sum(attempt.inputRecords() for attempt in attempts)


def measure_max_shuffle_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum number of shuffle records read by a single task."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = (
        context.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    )
    metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return max(
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )


def _run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table, columns in SCHEMAS.items():
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
            else:
                connection.register(table, pa.schema(columns).empty_table())
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the data directory and shared views and return its rows."""
    return _to_tuples(_run_sql(data_dir, prepend_shared_views(query)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        normalize_value(row)
        for row in zip(*(col.to_pylist() for col in table.columns), strict=True)
    ]


def normalize_value(value: object) -> object:
    """Normalize a value for comparison across Spark, Arrow and DuckDB."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(normalize_value(item) for item in value)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | None)]
    approximate = [value for value in row if isinstance(value, float | None)]
    return exact, [
        (value is None, f"{(value or 0.0) + 0.0:.5e}") for value in approximate
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-6)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [normalize_value(row) for row in actual]
    )
    expected_rows = [normalize_value(row) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    pairs = zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=True,
    )
    for left, right in pairs:
        matches = len(left) == len(right) and all(map(_values_match, left, right))
        assert matches, f"{left} instead of {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the data directory."""
    expected = _run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, _to_tuples(expected))
