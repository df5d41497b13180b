"""Parse CSV files into typed rows, flagging malformed records with a rejection reason.

Spark's CSV reader loses data here: it treats the first non-empty line as the header, cannot tell a
line-ending CR from a quoted one, supports only one null token and accepts ``NaN`` as a number.
Instead, tasks stream the files and split them into records, and built-in functions split and cast
the fields, which map to columns by position. Quoted fields may contain line breaks, so each file is
read by a single task and parallelism depends on the number of files.
"""

import io
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from shelfhouse.sources.files import open_decompressed

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _parse_number(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it is a finite number of that type."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
        return when(F.abs(number) < float("inf"), number)
    raise TypeError(
        f"a CSV column holds text or numbers, not {data_type.simpleString()}"
    )


def _unquote(text: Column) -> Column:
    inner = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"') & text.endswith('"'), inner).otherwise(text)


def _read_raw_records(files: DataFrame, delimiter: str) -> DataFrame:
    """Return one row per record, with its file metadata and raw bytes minus the line ending."""
    field_pattern = f'(?:{_QUOTED_PATTERN}|(?!"))[^{re.escape(delimiter)}]*+'
    is_complete_record = re.compile(
        f"{field_pattern}(?:{re.escape(delimiter)}{field_pattern})*+".encode()
    ).fullmatch

    def read_record_batches(path: str) -> Iterator[list[bytes]]:
        with io.BufferedReader(open_decompressed(path)) as file:
            file.readline()
            pending_lines = []
            while lines := file.readlines(_BYTES_PER_BATCH):
                records = []
                for line in lines:
                    if not is_complete_record(b'"' + line if pending_lines else line):
                        pending_lines.append(line)
                        continue
                    last_line = (
                        line[:-2]
                        if line.endswith(b"\r\n")
                        else line.removesuffix(b"\n")
                    )
                    if pending_lines or last_line:
                        records.append(b"".join(pending_lines) + last_line)
                        pending_lines = []
                yield records
            if pending_lines:
                yield [b"".join(pending_lines)]

    def read_partition(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                for records in read_record_batches(path):
                    record_texts = pyarrow.array(records, pyarrow.binary())
                    file_metadata = batch.take(pyarrow.repeat(row_index, len(records)))
                    yield file_metadata.append_column("record_text", record_texts)

    num_files, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, max(cores, math.ceil((total_bytes or 0) / _BYTES_PER_TASK)))
    )
    schema = StructType([*files.schema, StructField("record_text", BinaryType())])
    return files.repartition(num_partitions, "path").mapInArrow(read_partition, schema)


@dataclass(frozen=True)
class CsvFormat:
    """CSV with one header line, LF or CRLF endings, optional quotes and no escape character."""

    schema: StructType
    delimiter: str = ","
    null_tokens: tuple[str, ...] = ("", "NULL", "null")

    def read(self, files: DataFrame) -> DataFrame:
        """Parse every record in the listed ``files``, skipping headers and empty lines.

        Each row has the typed columns, the file metadata, the raw ``record_text``, a rejection
        ``reason`` and the ``bad_column``. The last two are null for valid records.
        """
        text = make_valid_utf8(col("record_text").cast("string"))
        records = _read_raw_records(files, self.delimiter).withColumn(
            "record_text", text
        )
        field_pattern = f"{re.escape(self.delimiter)}((?:{_QUOTED_PATTERN}?)?+[^{re.escape(self.delimiter)}]*+)"
        matches = regexp_extract_all(
            concat(lit(self.delimiter), "record_text"), lit(field_pattern)
        )
        # Wrap in explode so each record is split once, however many filters reference its fields.
        split_df = records.withColumn("_written", explode(array(matches)))
        null_literals = [
            lit(variant)
            for token in self.null_tokens
            for variant in (token, f'"{token}"')
        ]
        raw_fields = {
            name: get("_written", i) for i, name in enumerate(self.schema.names)
        }
        fields_df = split_df.withColumns(
            {
                name: when(~text.isin(null_literals), _unquote(text))
                for name, text in raw_fields.items()
            }
        )
        field_count_matches = size("_written") == len(self.schema)

        numeric_columns = {
            field.name: _parse_number(col(field.name), field.dataType)
            for field in self.schema
            if field.dataType != StringType()
        }
        cast_failures = (
            when(isnotnull(name) & isnull(numeric_columns[name]), name)
            for name in numeric_columns
        )
        bad_column = when(
            field_count_matches, coalesce(*cast_failures, lit(None).cast("string"))
        )
        reason = when(~field_count_matches, "field_count")
        reason = reason.when(isnotnull("bad_column"), "bad_number")
        typed_df = fields_df.withColumns(numeric_columns | {"bad_column": bad_column})
        return typed_df.withColumn("reason", reason).drop("_written")


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``CsvFormat.read``."""
    return records.filter(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the malformed records that ``filter_accepted`` drops."""
    return records.filter(col("reason").isNotNull())


def build_load_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report row counts and load status for each listed file, including files with no records."""
    file_keys = ["file_id", "file_name"]
    outcomes = records.select(*file_keys, col("reason").isNull().alias("sound"))
    counts = (
        outcomes.unionByName(files.select(file_keys), allowMissingColumns=True)
        .groupBy(file_keys)
        .agg(
            count("sound").alias("rows_parsed"),
            count_if(col("sound")).alias("rows_loaded"),
            count_if(~col("sound")).alias("rows_rejected"),
        )
    )
    status = (
        when(col("rows_rejected") == 0, "loaded")
        .when(col("rows_loaded") == 0, "failed")
        .otherwise("partly_loaded")
    )
    return counts.withColumn("status", status)
