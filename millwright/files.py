"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that every process resolves it to the same location."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    return sorted(_iter_entry_names(spark, folder))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Check whether a folder has entries other than the marker and checksum files that Spark's readers skip."""
    return any(
        not name.startswith(("_", ".")) for name in _iter_entry_names(spark, path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def input_size(df: DataFrame) -> int:
    """Estimate the size in bytes of the input files of ``df``.

    If several input files share a folder, the size of the whole folder is used.
    """
    path_by_folder: dict[str, str] = {}
    for path in map(unquote, df.inputFiles()):
        folder = path.rpartition("/")[0]
        path_by_folder[folder] = folder if folder in path_by_folder else path
    return sum(
        get_size_bytes(df.sparkSession, path) for path in path_by_folder.values()
    )


def glob_paths(spark: SparkSession, pattern: str) -> JavaObject:
    """Return the paths that match a glob, including hidden ones, as a JVM-side array."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )


def find_paths_recursive(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list entries matching ``pattern`` in a ``path`` column, including those Spark's readers skip."""
    jvm = spark._jvm
    matched_paths = jvm.java.util.ArrayList()
    guava = jvm.com.google.common
    while glob_paths(spark, join(folder, "*")):
        if paths := glob_paths(spark, join(folder, pattern)):
            scala_paths = jvm.scala.Predef.genericWrapArray(paths)
            matched_paths.addAll(
                jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(scala_paths)
            )
        folder = join(folder, "*")
    path_strings = guava.collect.Lists.transform(
        matched_paths, guava.base.Functions.toStringFunction()
    )
    java_dataset = spark._jsparkSession.createDataset(
        path_strings, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within its file system, failing if the destination already exists."""
    file_system, source = resolve_path(spark, path)
    _, destination = resolve_path(spark, new_path)
    if file_system.exists(destination):
        raise FileExistsError(f"{new_path} already exists")
    if not (
        file_system.mkdirs(destination.getParent())
        and file_system.rename(source, destination)
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    file_system, hadoop_path = resolve_path(spark, folder)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
