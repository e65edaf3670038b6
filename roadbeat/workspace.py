"""Working folders on storage shared by all executors.

Intermediate tables are written to shared storage rather than cached on executors, so losing an
executor causes a task retry instead of a job failure.
"""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from roadbeat.sources.folders import remove_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders allocated during the current ``run_pipeline`` call; unset outside of one.
_allocated_folders: ContextVar[list[str]] = ContextVar("handed_out")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadbeat-"))
    return sc.getCheckpointDir()


def allocate_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    _allocated_folders.get([]).append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return the job's subfolder of ``out_dir``, or allocate a folder if ``out_dir`` is not set.

    A rerun overwrites only the job's previous output and leaves the rest of ``out_dir`` untouched.
    """
    return (
        f"{out_dir.rstrip('/')}/{label}" if out_dir else allocate_folder(spark, label)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and get size statistics.

    Spark needs the size to plan a broadcast join. Without it, the large side of the join is
    already being shuffled by the time the other side is known to be small.
    """
    return _write_and_read(rows, allocate_folder(rows.sparkSession, label))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_pipeline(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named steps in order, materializing each result and retaining only the last.

    Once a result is written, the previous one is deleted along with any intermediate folders the
    step allocated. If a step fails, all of the pipeline's folders are deleted. Calls may be nested.
    """
    spark = rows.sparkSession
    folders = []
    parent_folders = _allocated_folders.get([])
    token = _allocated_folders.set(folders)
    try:
        for name, step in steps:
            rows = materialize(step(rows), name)
            while len(folders) > 1:
                remove_temp_folder(spark, folders.pop(0))
        parent_folders.extend(folders)
        return rows
    except Exception:
        for folder in folders:
            remove_temp_folder(spark, folder)
        raise
    finally:
        _allocated_folders.reset(token)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    while_any: Column,
    label: str,
) -> DataFrame:
    """Apply ``step(state, iteration)`` until no row matches ``while_any``, writing each state.

    Each state is deleted once the next is written, so ``step`` must not reference older states.
    """
    spark, previous_path = state.sparkSession, None
    for iteration in itertools.count():
        path = allocate_folder(spark, label)
        state = _write_and_read(step(state, iteration), path)
        if previous_path:
            remove_temp_folder(spark, previous_path)
        previous_path = path
        if state.filter(while_any).isEmpty():
            break
    return state
