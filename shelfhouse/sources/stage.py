"""Stages: folders of uploads, laid out as ``<root>/<stage_name>/<shard>/<file_id>~<file_name>``.

The id distinguishes uploads with the same name. A fixed number of shards lets a stage be listed in
parallel without one request per upload. A plain folder of files can also be loaded as a stage; its
files then have a null ``file_id`` and ``stage_name``.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from shelfhouse.sources import folders
from shelfhouse.sources.files import create_file, list_folder

_NUM_SHARDS = 32
_ENTRIES_PER_BATCH = 10_000

# With its id and escapes, a file name can exceed the 255-byte file system limit. Long names are
# therefore split across nested folders, with this separator between segments.
_LONG_NAME_BYTES = 200
_NAME_SEGMENT_SEPARATOR = "~/~"

# Spark ignores names that start with '.' or '_' or end in '._COPYING_', cannot open names with
# a colon, and infers compression from the extension. These rules percent-encode those cases and '~'.
_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    ("~", "%7E"),
    ("^_", "%5F"),
    (r"(?i)^\.|\.(?=(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$)", "%2E"),
)


def _escape_name(name: Column) -> Column:
    for pattern, replacement in _ESCAPES:
        name = regexp_replace(name, pattern, replacement)
    return name


def _unescape_name(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def file_columns(path: Column | None = None) -> dict[str, Column]:
    """Parse ``file_id``, ``stage_name`` and ``file_name`` from a path (default: the input file)."""
    is_url = path is None
    # This runs for every record, so split the path first and decode only the short segments.
    path = replace(
        "_metadata.file_path" if is_url else path, lit(_NAME_SEGMENT_SEPARATOR)
    )
    stage = substring_index(substring_index(path, "/", -3), "/", 1)
    basename = substring_index(path, "/", -1)
    file_id = when(
        basename.contains("~"), substring_index(basename, "~", 1).try_cast("long")
    )
    if is_url:
        stage = _unescape_name(stage)
        basename = _unescape_name(basename)
    is_upload = file_id.isNotNull()
    uploaded_name = _unescape_name(substring_index(basename, "~", -1))
    return {
        "file_id": file_id,
        "stage_name": when(is_upload, _unescape_name(stage)),
        "file_name": when(is_upload, uploaded_name).otherwise(basename),
    }


def create_stage(spark: SparkSession, root: str, stage_name: str) -> str:
    """Create the stage folder if it does not exist and return its path."""
    folder = f"{root}/{stage_name}"
    folders.make_folder(spark, folder)
    return folder


def write_uploads(uploads: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` to its stage as a UTF-8 file, from the executors.

    Spark's text writer would add a line ending, so the bytes are written directly. Each file is
    renamed into place once complete, so streams and retried tasks never see a partial file.
    """
    root = folders.qualify_path(uploads.sparkSession, root)

    def write_files(rows):
        for path, content in rows:
            with create_file(f"{root}/{path}") as file:
                file.write(content)

    stage = _escape_name(col("stage_name"))
    name = _escape_name(col("file_name"))
    segmented_name = regexp_replace(
        name, f"(?s).{{{_LONG_NAME_BYTES // 4}}}(?=.)", f"$0{_NAME_SEGMENT_SEPARATOR}"
    )
    name = when(octet_length(name) > _LONG_NAME_BYTES, segmented_name).otherwise(name)
    shard = pmod("file_id", lit(_NUM_SHARDS))
    path = format_string("%s/%s/%s~%s", stage, shard, "file_id", name).alias("path")
    uploads.select(path, col("file_text").cast("binary")).foreachPartition(write_files)


def list_files(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    """List the files under a stage or the root of all stages, optionally filtered by exact name.

    Each row has the ``file_columns`` plus ``size_bytes``, ``path`` and ``modified_at``.
    Spark's file sources skip empty files, so tasks list the folders directly. One task lists the
    top level, and the shards it finds are then listed in parallel.
    """
    base_path = folders.qualify_path(spark, folder)
    entry_schema = "path string, size_bytes long, modified_at timestamp"

    def expand_entries(entries: Iterable[dict], recursive: bool) -> Iterator[dict]:
        """Replace each folder (an entry with a null size) with its contents."""
        for entry in entries:
            if entry["size_bytes"] is not None:
                yield entry
                continue
            for name, info in list_folder(entry["path"], recursive):
                if not re.search("(^|/)[._]", name):
                    path = f"{entry['path']}/{name}"
                    size = info.size if info.is_file else None
                    yield {"path": path, "size_bytes": size, "modified_at": info.mtime}

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches):
            for batch in batches:
                for chunk in batched(
                    expand_entries(batch.to_pylist(), recursive), _ENTRIES_PER_BATCH
                ):
                    yield pyarrow.RecordBatch.from_pylist(chunk, schema=batch.schema)

        return entries.mapInArrow(list_entries, entry_schema)

    root_df = spark.range(0, 1, 1, 1).select(lit(base_path).alias("path"))
    shards = expand_folders(root_df.to(StructType.fromDDL(entry_schema)), False)
    entries = expand_folders(
        shards.repartition(spark.sparkContext.defaultParallelism, "path"), True
    )
    files = _select_file_metadata(entries.filter(col("size_bytes").isNotNull()))
    return files if file_name is None else files.filter(col("file_name") == file_name)


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``list_files`` metadata of non-empty files as they arrive, regardless of age."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    file_stream = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
        folder
    )
    column_mapping = {"length": "size_bytes", "modificationTime": "modified_at"}
    return _select_file_metadata(file_stream.withColumnsRenamed(column_mapping))


def _select_file_metadata(entries: DataFrame) -> DataFrame:
    files = entries.withColumns(file_columns(col("path")))
    return files.select(
        "file_id", "stage_name", "file_name", "size_bytes", "path", "modified_at"
    )


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every staged file as ``line_text``, without parsing or trimming."""
    lines = spark.read.text(folder, recursiveFileLookup=True).withColumns(
        file_columns()
    )
    return lines.select("file_id", "stage_name", col("value").alias("line_text"))
