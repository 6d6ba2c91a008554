"""CSV sources and sinks: headered files, typed by inference or kept as text."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from trendlens.sources.snapshots import SNAPSHOT_COLUMNS, country_of

log = logging.getLogger(__name__)

# Text columns of a snapshot file, without the columns added on landing.
SNAPSHOT_TEXT_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("file_name", "line_no", "arrived_at")]

# Quoting for snapshot files: fields in double quotes, quotes doubled, and
# line breaks allowed inside quoted fields.
SNAPSHOT_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def csv_inferred_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV with column types inferred from the values.

    Inference costs an extra pass over the data; use it for small or ad-hoc
    files and give a schema for large ones.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    log.info("inferred schema of %s: %s", path, df.schema.simpleString())
    return df


def schema_rows(df: DataFrame) -> list[tuple[str, str]]:
    """(column, type) pairs of a DataFrame's schema, for reporting."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def whole_number_equals(c: str, value: int):
    """True when a column, read as a whole number after trimming outer spaces,
    equals `value`; works whether inference made the column a number or text."""
    text = F.trim(F.col(c).cast("string"))
    return F.coalesce(
        F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("decimal(38,0)") == F.lit(value)),
        F.lit(False),
    )


def csv_multiline_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV whose quoted fields hold commas, doubled quotes and line breaks.

    Every column stays a string. With `columns`, that schema is used (by name
    from the header is not possible in CSV, so the order must match).
    Multi-line files cannot be split, so parallelism comes from having many files.
    """
    reader = spark.read.options(multiLine="true", **SNAPSHOT_CSV_OPTIONS)
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def country_file_scan(spark: SparkSession, path: str | list[str],
                      columns: list[str] | None = None, max_columns: int = 64) -> DataFrame:
    """Read per-country snapshot CSV files whose headers may differ.

    Each file is bound by its own header: columns are matched by name, so
    reordered columns land in the right place and a column a file lacks is
    null. Returns file_name, line_no (record number in the file, from 1),
    arrived_at (when the file was last changed, in UTC), `columns` (the
    snapshot text columns by default) and country. An empty field is null.

    Files are read positionally with multi-line parsing, which keeps every
    file whole and in order inside one task. A step over Arrow batches then
    takes each file's first record as its header and picks whole columns by
    it. No file is opened on the driver. A file whose header fills all
    `max_columns` positions raises an error rather than losing columns.
    """
    wanted = list(columns or SNAPSHOT_TEXT_COLUMNS)
    positional = StructType([StructField(f"_c{i}", StringType()) for i in range(max_columns)])
    raw = (
        spark.read.schema(positional)
        .options(multiLine="true", header="false", mode="PERMISSIVE", quote='"', escape='"')
        .csv(path)
        .select(F.col("_metadata.file_name").alias("file_name"),
                F.unix_micros("_metadata.file_modification_time").alias("changed"), *positional.fieldNames())
    )
    out_schema = StructType(
        [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("changed", LongType())]
        + [StructField(c, StringType()) for c in wanted]
    )
    arrived = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, changed / 1000000)")
    return raw.mapInArrow(_name_by_header(wanted, max_columns), out_schema).select(
        "file_name", "line_no", arrived.alias("arrived_at"),
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in wanted), country_of("file_name").alias("country"))


def _name_by_header(wanted: list[str], max_columns: int):
    """Per-partition function binding positional fields to each file's header."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, header, line = None, {}, 0
        for batch in batches:
            files = batch["file_name"].to_pylist()
            starts = [i for i in range(len(files)) if i == 0 or files[i] != files[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(files)], strict=True):
                part = batch.slice(start, end - start)
                if files[start] != name:
                    name, line = files[start], 0
                    header = {part[f"_c{i}"][0].as_py(): f"_c{i}" for i in range(max_columns)}
                    if part[f"_c{max_columns - 1}"][0].is_valid:
                        raise ValueError(f"{name} may have more than {max_columns} columns; pass a larger max_columns")
                    part = part.slice(1)
                count = len(part)
                yield pa.RecordBatch.from_arrays(
                    [part["file_name"], pa.array(range(line + 1, line + count + 1), pa.int64()), part["changed"],
                     *(part[header[c]] if c in header else pa.nulls(count, pa.string()) for c in wanted)],
                    names=["file_name", "line_no", "changed", *wanted])
                line += count

    return run


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Write records as headered CSV with every field quoted and text kept as is.

    Timestamps are written as 'yyyy-MM-dd HH:mm:ss' in UTC and numbers as plain
    decimals. The output is a folder of part files written in parallel (a
    single file would force the whole table through one task); an existing
    folder is an error, never replaced.
    """
    def utc_text(field: StructField) -> Column:
        """Zone-less times are UTC already; formatting them would go through the session's zone."""
        if isinstance(field.dataType, TimestampNTZType):
            return F.substring(F.col(field.name).cast("string"), 1, 19)
        return F.date_format(F.to_utc_timestamp(field.name, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")

    out = df.select(*[
        utc_text(f).alias(f.name) if isinstance(f.dataType, (TimestampType, TimestampNTZType))
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("errorifexists")
        .options(quoteAll="true", ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false", **SNAPSHOT_CSV_OPTIONS)
        .csv(path))
