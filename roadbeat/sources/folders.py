"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def java_class(spark: SparkSession, class_name: str):
    """Look up a class in the Spark driver's JVM."""
    return getattr(spark.sparkContext._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that does not depend on the working directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    if not (statuses := file_system.globStatus(path)):
        return []
    # Join the paths in the JVM, since fetching them individually takes three Py4J calls each.
    paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location exists and is a folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isDirectory(path)


def write_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    file_system, path = _get_fs_and_path(spark, file_path)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, file_path: str) -> str | None:
    """Read a small text file. Return None if it is missing or fails its checksum after a crash."""
    file_system, path = _get_fs_and_path(spark, file_path)
    if not (file_system.isDirectory(path.getParent()) and file_system.exists(path)):
        return None
    with closing(file_system.open(path)) as stream:
        try:
            return stream.readAllBytes().decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
    return None


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one file system. The target must not exist yet."""
    (file_system, src_path), (_, dst_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}.")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created in this run."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)
