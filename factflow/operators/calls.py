"""A flat, typed view of delivered call records shared by the reports.

Delivered records nest their fields under ``atendimento`` and ``cliente``.
``call_view`` lifts the fields a report needs to flat columns with short
names and adds the parsed ones:

- ``event_time``: ``atendimento.data`` as a UTC instant, null unless it is a
  valid ``dd/MM/yyyy HH:mm:ss`` time with two-digit fields and a real date;
- ``day``: the UTC day of ``event_time``;
- ``duration_s``: whole seconds of a valid ``HH:mm:ss.SSS`` duration;
- ``rating``: ``atendimento.avaliacao`` as a finite number, else null.

Selecting only the needed names lets Parquet read only those nested fields.
Filters are applied before re-deliveries are dropped, so the shuffle that
drops them carries only the rows and columns a report uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.functions import convert as cv

EVENT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
DURATION_FORMAT = "HH:mm:ss.SSS"

SOURCE_FIELDS = {
    "record_id": "record_id",
    "received_at": "received_at",
    "source_file": "source_file",
    "protocol": "atendimento.protocolo",
    "rating_text": "atendimento.avaliacao",
    "duration_text": "atendimento.duracao",
    "operator": "atendimento.operador",
    "event_text": "atendimento.data",
    "status": "atendimento.status",
    "phone": "atendimento.telefoneDiscado",
    "detail": "atendimento.detalhes",
    "client": "cliente.cpf",
    "channel": "canal",
}


def _column(name: str) -> Column:
    if name in SOURCE_FIELDS:
        return F.col(SOURCE_FIELDS[name])
    if name == "event_time":
        return cv.parse_event_time(F.col(SOURCE_FIELDS["event_text"]), EVENT_TIME_FORMAT)
    if name == "day":
        return cv.utc_day(_column("event_time"))
    if name == "duration_s":
        return cv.duration_seconds(F.col(SOURCE_FIELDS["duration_text"]), DURATION_FORMAT)
    if name == "rating":
        return cv.finite_number(F.col(SOURCE_FIELDS["rating_text"]))
    if name == "status_norm":
        return cv.normalized_text(F.col(SOURCE_FIELDS["status"]))
    raise KeyError(f"unknown call field {name!r}")


def call_view(
    calls: DataFrame,
    fields: Sequence[str],
    *,
    valid_time: bool = False,
    not_null: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Flat call rows with ``fields``, optionally filtered and without re-deliveries.

    ``valid_time`` keeps rows with a valid event time, ``not_null`` rows whose
    listed fields are present, and ``distinct`` one row per ``record_id``.
    Copies of a record are equal in every column, so any copy will do.
    """
    names = list(dict.fromkeys(list(fields) + list(not_null) + (["record_id"] if distinct else [])))
    if valid_time and "event_time" not in names:
        names.append("event_time")
    df = calls.select(*[_column(n).alias(n) for n in names])
    cond = None
    for n in list(not_null) + (["event_time"] if valid_time else []):
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    if cond is not None:
        df = df.where(cond)
    if distinct:
        # Copies are equal in every column, and grouping by all of them hashes without sorting.
        df = df.distinct()
    return df


def is_abandoned(status_col: str = "status") -> Column:
    """True when a status reads 'abandoned', ignoring case and padding."""
    return F.coalesce(cv.normalized_text(F.col(status_col)) == "abandoned", F.lit(False))
