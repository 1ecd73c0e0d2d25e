"""Saves the readable records of JSON documents that are not valid as a whole.

A stopped export leaves an array without its end, and some senders write one
record per line where a document is expected. Everything up to the first
place that does not fit is still good.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.functions.convert import strip_space
from factflow.functions.jsontext import is_json_container_text
from factflow.session import ship_by_value
from factflow.sources.landing import records_from_text
from factflow.spec import FactSpec

START = re.compile(r"[ \t\r\n]*\[?[ \t\r\n]*")
# Records stand apart by a comma, white space or both.
BETWEEN = re.compile(r"[ \t\r\n]*,[ \t\r\n]*|[ \t\r\n]+")
END = re.compile(r"[ \t\r\n]*\]?[ \t\r\n]*")


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def readable_records(body: str) -> tuple[list[str], int]:
    """The texts of the complete objects at a document's start, and where reading stopped.

    That place is the length of the document if all of it was read.
    """
    decoder = json.JSONDecoder(parse_constant=_not_json)
    at, records = START.match(body).end(), []
    while body.startswith("{", at):
        try:
            end = decoder.raw_decode(body, at)[1]
        except (ValueError, RecursionError):
            return records, at
        records.append(body[at:end])
        at = end
        between = BETWEEN.match(body, at)
        if not between or not body.startswith("{", between.end()):
            break
        at = between.end()
    return records, END.match(body, at).end()


@dataclass
class Recovered:
    facts: DataFrame
    unreadable: DataFrame


def recover_records(docs: DataFrame, spec: FactSpec, key: str = "file_path") -> Recovered:
    """Fact rows of the readable records in documents that are not valid JSON.

    ``docs`` has ``key`` and ``body``. ``facts`` holds key, position (from 1)
    and the spec's columns; ``unreadable`` holds the key of each document that
    could not be read to its end, with the place where reading stopped, from
    0, and the number of records before it. Objects inside an incomplete
    record are not records.
    """
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(readable_records(body), len(body)) for body in batch.column(1).to_pylist()]
            records = pa.array([texts for (texts, _), _ in found], pa.list_(pa.string()))
            stops = pa.array([at if at < length else None for (_, at), length in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), records, stops], [key, "records", "stopped_at"])

    broken = docs.where(F.col("body").isNotNull() & ~is_json_container_text(strip_space(F.col("body"))))
    kind = docs.schema[key].dataType.simpleString()
    read = broken.select(key, "body").mapInArrow(run, f"`{key}` {kind}, records array<string>, stopped_at long")
    records = read.select(key, F.posexplode("records").alias("place", "text"))
    numbered = records.select(key, (F.col("place") + 1).alias("position"), "text")
    facts = records_from_text(numbered, "text", spec, [key, "position"])
    unreadable = read.where("stopped_at is not null").select(key, "stopped_at", F.size("records").alias("records"))
    return Recovered(facts=facts, unreadable=unreadable)
