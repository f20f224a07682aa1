"""CSV raw exports and the processed event log in its exchange format.

The processed log is exchanged as CSV with the XES-style column names
``case:concept:name``, ``concept:name``, ``start:timestamp``,
``end:timestamp`` and ``time:timestamp``.  Writes produce folders of part
files; reads parse the timestamp columns either leniently (bad text becomes
null and the row is dropped) or strictly (bad text fails the job).
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.timestamps import parse_timestamp, parse_timestamp_strict

# Canonical column -> exchange name of the processed event log.
XES_NAMES = {
    "case_id": "case:concept:name",
    "activity": "concept:name",
    "start_ts": "start:timestamp",
    "end_ts": "end:timestamp",
    "event_ts": "time:timestamp",
}

# Null marker in exchanged CSV files, so that an empty label and a missing one
# stay apart (the PostgreSQL COPY convention; text equal to it reads as null).
CSV_NULL = "\\N"

# Timestamp text written to CSV: ISO date, 'T', time with microseconds, UTC 'Z'.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Raw export column -> canonical raw column.
RAW_EXPORT_NAMES = {"ENCOUNTER": "encounter", "START": "start", "STOP": "stop", "DESCRIPTION": "description"}


def read_raw_export(spark: SparkSession, path: str, sep: str = ";", all_columns: bool = False) -> DataFrame:
    """Read a raw procedure export (CSV with header), picking columns by name.

    Each file is read by its own header, so files may differ in their columns and
    in the order of them.  Names are stripped of surrounding white space, every value stays
    text, and quoted values may hold line breaks, so a file is read by one task:
    export large logs as many files.  Other columns are ignored, or follow
    under their own names with ``all_columns``.  ``line_no`` records file order as an
    orderable struct (file, block, row) since CSV has no row index.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    headers: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).collect():
        headers.setdefault(row["header"], []).append(row["file"])
    parts = [_read_alike(spark, files, sep, all_columns) for _, files in sorted(headers.items())] or [_read_alike(spark, path, sep, all_columns)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_alike(spark: SparkSession, files: list[str] | str, sep: str, all_columns: bool) -> DataFrame:
    """Exports that have the same header."""
    raw = (
        spark.read.option("header", True).option("sep", sep).option("escape", '"')
        .option("inferSchema", False).option("multiLine", True).csv(files)
    )
    raw = raw.toDF(*[c.removeprefix("\ufeff").strip() for c in raw.columns])
    missing = [c for c in RAW_EXPORT_NAMES if c not in raw.columns]
    if missing:
        raise ValueError(f"raw export {files} lacks columns {missing}")
    return raw.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
        *[F.col(src).alias(dst) for src, dst in RAW_EXPORT_NAMES.items()],
        *[F.col(f"`{c}`") for c in raw.columns if all_columns and c not in RAW_EXPORT_NAMES],
    )


def _records(content: str | None) -> Iterator[list[str]]:
    """Records of a ``;``-separated text, the names first; blank lines and a byte-order mark don't count."""
    csv.field_size_limit(sys.maxsize)
    text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return filter(None, csv.reader(text, delimiter=";"))


def _names(records: Iterator[list[str]]) -> list[str]:
    return [name.strip() for name in next(records, [])]


def _parse_exports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.int64()), ("record", pa.int64()), *[(c, pa.string()) for c in RAW_EXPORT_NAMES.values()],
                        ("fields", pa.map_(pa.string(), pa.string()))])
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            records = _records(content.as_py())
            names = _names(records)
            if not set(RAW_EXPORT_NAMES) <= set(names):
                continue
            at = [names.index(name) for name in RAW_EXPORT_NAMES]
            first = {name: i for i, name in reversed(list(enumerate(names)))}  # of a name that stands twice
            numbered = enumerate(records, 1)
            while part := list(islice(numbered, 10_000)):
                rows = []
                for number, record in part:
                    values = [value or None for value in record] + [None] * (len(names) - len(record))
                    rows.append((file_id, number, *[values[i] for i in at], [(name, values[i]) for name, i in first.items()]))
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def parse_exports(files: DataFrame) -> DataFrame:
    """Every record of raw exports held as text in ``files (file_id, content)``.

    Gives ``line_no`` (file and record, orderable), the raw columns of the event
    log by name, and ``fields`` with all columns of the file.  Empty and missing
    fields are null, other values stay as written.  A file without content or
    without one of the needed columns has no records; see :func:`incomplete_exports`.
    """
    columns = ", ".join(f"{c} string" for c in RAW_EXPORT_NAMES.values())
    parsed = files.select(F.col("file_id").cast("long"), "content").mapInArrow(
        _parse_exports, f"file_id long, record long, {columns}, fields map<string, string>"
    )
    return parsed.select(F.struct("file_id", "record").alias("line_no"), *RAW_EXPORT_NAMES.values(), "fields")


def incomplete_exports(files: DataFrame) -> DataFrame:
    """``file_id, missing`` of each export that lacks needed columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = [[c for c in RAW_EXPORT_NAMES if c not in names] for names in (_names(_records(t.as_py())) for t in batch.column("content"))]
            found = pa.record_batch({"file_id": batch.column("file_id"), "missing": pa.array(missing, pa.list_(pa.string()))})
            yield found.filter(pa.array([bool(m) for m in missing], pa.bool_()))

    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(run, "file_id long, missing array<string>")


def _ts_text(c: str):
    return F.date_format(F.col(c), CSV_TIMESTAMP_FORMAT)


def write_transition_report(trans: DataFrame, path: str) -> str:
    """Write the waiting-transition report as CSV with header, replacing ``path``.

    Case, activity, start and end carry their exchange names; timestamps are
    written like ``2011-01-14 22:49:36+00:00``.
    """
    ts = "yyyy-MM-dd HH:mm:ssxxx"
    out = trans.select(
        F.col("case_id").alias(XES_NAMES["case_id"]),
        F.col("activity").alias(XES_NAMES["activity"]),
        "next_activity",
        F.date_format("start_ts", ts).alias(XES_NAMES["start_ts"]),
        F.date_format("end_ts", ts).alias(XES_NAMES["end_ts"]),
        F.date_format("next_start", ts).alias("next_start"),
        "raw_gap_min", "waiting_min", "date", "is_holiday", "is_weekend", "day_type",
    )
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
        .option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_event_log(log: DataFrame, path: str, order: bool = True) -> str:
    """Write the processed log as CSV with header under its exchange names, replacing ``path``.

    With ``order`` the rows are written ordered by case, start, end, then
    ``line_no`` (file order) when the log carries it.
    """
    if order:
        keys = ["case_id", "start_ts", "end_ts"] + (["line_no"] if "line_no" in log.columns else [])
        log = log.orderBy(*keys)
    out = log.select(
        F.col("case_id").alias(XES_NAMES["case_id"]),
        F.col("activity").alias(XES_NAMES["activity"]),
        _ts_text("start_ts").alias(XES_NAMES["start_ts"]),
        _ts_text("end_ts").alias(XES_NAMES["end_ts"]),
        _ts_text("event_ts").alias(XES_NAMES["event_ts"]),
    )
    # Spark trims text on CSV write by default; labels must survive unchanged.
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("quoteAll", True).option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_event_log(spark: SparkSession, path: str, strict: bool = True, with_position: bool = False) -> DataFrame:
    """Read a processed log written by :func:`write_event_log`.

    ``strict``: any timestamp text that does not parse fails the job.
    Otherwise unreadable times become null and those rows are dropped, as the
    feature stage does.  ``with_position`` adds ``line_no``, the row's place
    in the written files (file, then row), which breaks ties the way the
    writer's order did.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("multiLine", True).option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    needed = [XES_NAMES[c] for c in ("case_id", "activity", "start_ts", "end_ts")]
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise ValueError(f"event log {path} lacks columns {missing}")
    parse = (lambda c, what: parse_timestamp_strict(c, what)) if strict else (lambda c, what: parse_timestamp(c))
    event_col = XES_NAMES["event_ts"] if XES_NAMES["event_ts"] in raw.columns else XES_NAMES["start_ts"]
    position = [
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no")
    ] if with_position else []
    log = raw.select(
        *position,
        F.col(f"`{XES_NAMES['case_id']}`").alias("case_id"),
        F.col(f"`{XES_NAMES['activity']}`").alias("activity"),
        parse(F.col(f"`{XES_NAMES['start_ts']}`"), "start").alias("start_ts"),
        parse(F.col(f"`{XES_NAMES['end_ts']}`"), "end").alias("end_ts"),
        parse(F.col(f"`{event_col}`"), "event time").alias("event_ts"),
    )
    if not strict:
        log = log.dropna(subset=["case_id", "start_ts", "end_ts"])
    return log
