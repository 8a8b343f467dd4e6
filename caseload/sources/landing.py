"""Read landing directories as DataFrames: one row per file, or one per byte range for files of any size.

File IDs are assigned in path order, so download directories named by date are numbered oldest first.
Subdirectories are ignored. Empty files, which Spark's readers skip, are included with empty content.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.joins import lookup_join
from caseload.operators.ordered import number_rows
from caseload.operators.staging import (
    MaterializedTable,
    checkpoint,
    create_small_df,
    stage,
)
from caseload.session import RANGE_BYTES, get_size_limit

# Spark reports the same local path as both file:/a and file:///a.
_NORMALIZE_PATH_SQL = "regexp_replace({}, '^([a-z0-9]+):/+', '$1:/') AS path"
_FILE_PATH_SQL = _NORMALIZE_PATH_SQL.format("_metadata.file_path")

# A JSON file may be a single line, but every document in it has a closing brace.
_RECORD_DELIMITER = "}"
_BYTE_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "data": pa.binary()}
)


def read_landing_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``file_content`` per file. Each file must fit in a single column value."""
    files_df = spark.read.format("binaryFile").load(list(folders))
    listing = _list_input_files(files_df)
    contents_df = files_df.selectExpr(_FILE_PATH_SQL, "string(content) AS file_content")
    empty_files_df = listing.frame.filter("size_bytes = 0").withColumn(
        "file_content", F.lit("")
    )
    return (
        lookup_join(contents_df, listing, ["path"])
        .unionByName(empty_files_df)
        .select("file_id", "file_name", "file_content")
    )


def read_landing_ranges(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the byte ranges of the ``.json`` files, and an empty range for every other file.

    Spark's text reader splits large files across tasks on any file system, but strips a leading byte order
    mark (BOM) and a trailing delimiter. The file size determines which of them to restore.
    """
    listing = _list_input_files(spark.read.format("binaryFile").load(list(folders)))
    records_df = spark.read.text(
        list(folders), lineSep=_RECORD_DELIMITER, pathGlobFilter="*.json"
    )
    records_df = records_df.selectExpr(
        _FILE_PATH_SQL, "_metadata.file_block_start AS split", "binary(value) AS record"
    )
    to_byte_ranges = partial(
        _records_to_byte_ranges, n_bytes=get_size_limit(spark, RANGE_BYTES)
    )
    ranges_df = checkpoint(
        records_df.mapInArrow(to_byte_ranges, "path string, offset bigint, data binary")
    )

    bytes_read_df = ranges_df.groupBy("path").agg(
        F.sum(F.length("data")).alias("n_read")
    )
    bytes_dropped_df = lookup_join(listing.frame, bytes_read_df, ["path"]).selectExpr(
        "*",
        "IF(endswith(file_name, '.json'), size_bytes - zeroifnull(n_read), 0) AS n_dropped",
    )
    bom_df = bytes_dropped_df.filter(f"n_dropped >= {len(BOM_UTF8)}").select(
        "path", F.lit(-1), F.lit(BOM_UTF8)
    )
    trailer_df = bytes_dropped_df.selectExpr(
        "path",
        "size_bytes",
        f"binary(repeat('{_RECORD_DELIMITER}', n_dropped % {len(BOM_UTF8)}))",
    )
    return lookup_join(
        ranges_df.union(bom_df).union(trailer_df), listing, ["path"], "inner"
    ).drop("path")


def _list_input_files(files_df: DataFrame) -> MaterializedTable:
    """List each ``path`` in a scan's file index, with its ``size_bytes``, ``file_id`` and ``file_name``."""
    paths_df = create_small_df(
        files_df.sparkSession, zip(files_df.inputFiles()), "path string"
    )
    sizes_df = files_df.selectExpr(_FILE_PATH_SQL, "length AS size_bytes")
    listing_df = lookup_join(
        paths_df.selectExpr(_NORMALIZE_PATH_SQL.format("path")), sizes_df, ["path"]
    ).fillna(0)
    file_name_expr = (
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
    )
    return stage(
        number_rows(stage(listing_df), [], ["path"], "file_id").selectExpr(
            "*", file_name_expr
        )
    )


def _records_to_byte_ranges(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's records into byte ranges, restoring the delimiter before all but a file's first record."""
    delimiter = _RECORD_DELIMITER.encode()
    current_split = None
    offset = 0
    for batch in batches:
        for chunk in _split_batch(batch, n_bytes):
            path, start = split = chunk["path"][0].as_py(), chunk["split"][0].as_py()
            is_file_start = split != current_split and start == 0
            offset = offset if split == current_split else start
            current_split = split
            data = delimiter.join(
                [*([] if is_file_start else [b""]), *chunk["record"].to_pylist()]
            )
            if data:
                yield pa.record_batch([[path], [offset], [data]], _BYTE_RANGE_SCHEMA)
            offset += len(data)


def _split_batch(batch: pa.RecordBatch, n_bytes: int) -> Sequence[pa.RecordBatch]:
    """Slice a batch at input split boundaries and roughly every ``n_bytes``."""
    size_buckets = (
        np.cumsum(pc.binary_length(batch["record"]).to_numpy() + 1) // n_bytes
    )
    chunk_keys = [
        batch["path"].dictionary_encode().indices.to_numpy(),
        batch["split"].to_numpy(),
        size_buckets,
    ]
    starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]
