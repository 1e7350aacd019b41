"""Helpers for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.operators.reshape import create_empty_df


def materialize(df: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, which truncates its lineage."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the given columns of a Parquet table, or return an empty DataFrame if it is missing."""
    schema = StructType.fromDDL(schema_ddl)
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def glob_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the full path of every file that matches a glob pattern to its size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path. The catalog would resolve a relative one against its own directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json_state(spark: SparkSession, path: str, state: Any) -> None:
    """Write a small JSON state file, such as a job's progress marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(state).encode())
    finally:
        stream.close()


def read_json_state(spark: SparkSession, path: str) -> Any:
    """Read a file from ``write_json_state``; return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
