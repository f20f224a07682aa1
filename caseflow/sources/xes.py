"""Event logs in XES, the XML exchange format of process-mining tools.

A log is a folder of files, each a log of its own with whole traces.  Events
are written one by one and read one by one, so a trace of any length takes no
more memory than a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<log xes.version="1.0" xes.features="" xmlns="http://www.xes-standard.org/">\n'
    '<extension name="Concept" prefix="concept" uri="http://www.xes-standard.org/concept.xesext"/>\n'
    '<extension name="Time" prefix="time" uri="http://www.xes-standard.org/time.xesext"/>\n'
    '<classifier name="Activity" keys="concept:name"/>'
)
#: Characters that XML 1.0 forbids, and those that a parser would change inside an attribute.
_FORBIDDEN = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;"))
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_ROWS = 10_000
_PIECE = 1 << 20


def _text(key: str, value: str) -> Column:
    escaped = F.regexp_replace(value, _FORBIDDEN, "")
    for plain, code in _ESCAPES:
        escaped = F.replace(escaped, F.lit(plain), F.lit(code))
    return F.concat(F.lit(f'<string key="{key}" value="'), escaped, F.lit('"/>'))


def _date(key: str, value: str) -> Column:
    return F.concat(F.lit(f'<date key="{key}" value="'), F.date_format(value, _TIME), F.lit('"/>'))


def _framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put what opens and closes a log around the lines of a partition, which become a file."""
    lines = lambda values: pa.record_batch({"value": values})  # all alike, also in what may be null
    yield lines(pa.array([_HEAD]))
    for batch in batches:
        yield lines(batch.column("value"))
    yield lines(pa.array(["</log>"]))


def write_xes(log: DataFrame, path: str) -> str:
    """Write ``log (case_id, activity, start_ts, end_ts, seq, case_size)`` as XES files in the new folder ``path``.

    ``seq`` is the place of an event in its case, from 1 to ``case_size``.
    A null text or time is left out.  Characters that XML can't hold are dropped.
    """
    attributes = F.concat_ws(
        "", _text("concept:name", "activity"), _date("start:timestamp", "start_ts"), _date("end:timestamp", "end_ts"), _date("time:timestamp", "start_ts")
    )
    opening = F.when(F.col("seq") == 1, F.concat_ws("", F.lit("<trace>"), _text("concept:name", "case_id"), F.lit("\n"))).otherwise("")
    closing = F.when(F.col("seq") == F.col("case_size"), "\n</trace>").otherwise("")
    ordered = log.repartition("case_id").sortWithinPartitions("case_id", "seq")
    lines = ordered.select(F.concat(opening, F.lit("<event>"), attributes, F.lit("</event>"), closing).alias("value"))
    lines.mapInArrow(_framed, "value string").write.option("maxRecordsPerFile", 0).text(path)
    return path


def _open(path: str):
    """A stream of a file that Spark names by its URI, inflated if its name says it is compressed."""
    files, where = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path).replace("s3a://", "s3://", 1))
    return files.open_input_stream(where)


def _events(path: str) -> Iterator[tuple]:
    """``(trace, place in it, name, start, end)`` of each event of a file, read piece by piece."""
    above, found = [""], []
    values: dict[str, str | None] = {}
    case, seq = None, 0

    def opened(tag: str, attributes: dict[str, str]) -> None:
        nonlocal case, seq, values
        name, parent = tag.rpartition(" ")[2], above[-1]
        above.append(name)
        if parent == "event":
            values[attributes.get("key")] = attributes.get("value")
        elif name == "event":
            values = {}
        elif name == "trace":
            case, seq = None, 0
        elif name == "string" and parent == "trace" and attributes.get("key") == "concept:name":
            case = attributes.get("value")

    def closed(_: str) -> None:
        nonlocal seq
        if above.pop() == "event" and above[-1] == "trace":
            seq += 1
            start = values.get("start:timestamp") or values.get("time:timestamp")
            found.append((case, seq, values.get("concept:name"), start, values.get("end:timestamp") or values.get("time:timestamp")))

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    with _open(path) as file:
        while piece := file.read(_PIECE):
            parser.Parse(piece)
            yield from found
            found.clear()
        parser.Parse(b"", True)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"case_id": pa.string(), "seq": pa.int32(), "activity": pa.string(), "start_ts": pa.string(), "end_ts": pa.string()}
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows: list[tuple] = []
            for event in _events(path):
                rows.append(event)
                if len(rows) == _ROWS:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def read_xes(spark: SparkSession, path: str) -> DataFrame:
    """The events of all XES files of a folder: ``case_id, seq, activity, start_ts, end_ts``.

    ``seq`` is the place in the trace.  An event with one time only starts and
    ends then.  The name of a trace must stand before its events.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    # paths are so short that Spark would otherwise give all files to one task
    events = files.repartitionByRange(max(1, len(files.inputFiles())), "path").mapInArrow(_read, "case_id string, seq int, activity string, start_ts string, end_ts string")
    return events.withColumns({name: F.col(name).cast("timestamp") for name in ("start_ts", "end_ts")})
