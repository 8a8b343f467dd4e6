"""Read and write small sidecar text files on any file system that Spark can write to."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from caseload.session import resolve_hadoop_path


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(_get_raw_file_system(file_system).create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a UTF-8 text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a temporary file and rename it over ``path``, so a failure leaves either the old or the new contents."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_note(spark, temp_path, text)
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, temp_path
    ), resolve_hadoop_path(spark, path)
    if not (
        _is_local_file_system(file_system)
        and _get_raw_file_system(file_system).rename(source, target)
    ):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileUtil.rename(file_system, source, target, options)


def _is_local_file_system(file_system: JavaObject) -> bool:
    return file_system.getUri().getScheme() == "file"


def _get_raw_file_system(file_system: JavaObject) -> JavaObject:
    """Bypass Hadoop's local checksum files, since a file and its checksum can't be renamed together atomically."""
    return (
        file_system.getRawFileSystem()
        if _is_local_file_system(file_system)
        else file_system
    )
