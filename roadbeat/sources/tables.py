"""Read the tables in a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadbeat.sources.parts import (
    get_bound_checkpoint,
    list_committed_parts,
    list_parts,
)

# Approximate bytes of Parquet per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, using the schema stored in its files."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables in the given order. Stores of one ingest stream are read at the same commit."""
    paths = [table_path(data_dir, name) for name in names]
    store_paths = [path for path in paths if get_bound_checkpoint(spark, path)]
    parts_by_path = dict(zip(store_paths, list_committed_parts(spark, *store_paths)))

    def read_path(path: str) -> DataFrame:
        if parts_by_path.get(path):
            return spark.read.option("basePath", path).parquet(
                *(part.path for part in parts_by_path[path])
            )
        return (
            spark.read.parquet(path).limit(0)
            if path in parts_by_path
            else spark.read.parquet(path)
        )

    return [read_path(path) for path in paths]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so that work on it is optimised away."""
    return spark.createDataFrame([], schema).limit(0)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, in place and without copying it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # The file source accepts a single file only if the path is a glob pattern.
    pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        **rate_limit, recursiveFileLookup=True
    )
    return reader.parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as a stream; files added to its folder arrive in later micro-batches.

    Raises ``ValueError`` for a compacted store, since compaction would redeliver its rows.
    """
    path = table_path(data_dir, name)
    if any(part.is_folded for part in list_parts(spark, path)):
        raise ValueError(
            f"{path} is compacted, and so cannot be followed. Follow the topic."
        )
    return stream_files(spark, path, read_table(spark, data_dir, name).schema)
