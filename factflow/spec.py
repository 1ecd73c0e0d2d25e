"""Declarative fact specs.

A spec names one fact table and its ordered columns. Each column ("dimension")
has an output ``name``, a dotted source path ``value``, an optional ``type``
and, on the event-time column, ``isTimeDimension`` with a datetime ``format``.

``type`` is either a string (``"text"``, ``"float"``, ``"long"`` or any other
name, which keeps the value as text in the fact and is declared as that name
downstream) or an object ``{source, destination, format}``; the only known
object source is ``"duration"``.

Specs are validated on the driver before any Spark job reads data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import ArrayType, StructType

RESERVED_NAMES = ("count", "__time", "segment_day")
# Rules in the order they are checked; the first broken one is reported.
RULES = ("unknown_source", "two_time_columns", "repeated_name", "reserved_name", "missing_path")


class SpecError(ValueError):
    """A spec breaks one of ``RULES``; ``rule`` names which."""

    def __init__(self, rule: str, message: str):
        super().__init__(f"{rule}: {message}")
        self.rule = rule


@dataclass(frozen=True)
class Dimension:
    name: str
    value: str
    type_name: str | None = None
    source: str | None = None
    destination: str | None = None
    type_format: str | None = None
    is_time: bool = False
    format: str | None = None

    @property
    def is_duration(self) -> bool:
        return self.source == "duration"

    @property
    def fact_kind(self) -> str:
        """How the value is converted in the fact: text, float, long, duration_long or duration_text."""
        if self.source is not None:
            return "duration_long" if self.destination == "long" else "duration_text"
        if self.type_name == "float":
            return "float"
        if self.type_name == "long":
            return "long"
        return "text"

    @property
    def declared_type(self) -> str:
        """The type declared for the column downstream of the fact."""
        if self.source is not None:
            return self.destination or "string"
        return self.type_name or "string"


@dataclass(frozen=True)
class FactSpec:
    name: str
    dimensions: tuple[Dimension, ...]
    file_type: str | None = None
    compression: str | None = None
    raw: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def from_dict(cls, spec: dict[str, Any]) -> FactSpec:
        fact = spec.get("fact") or {}
        dims = []
        for d in fact.get("dimensions") or []:
            t = d.get("type")
            is_time = bool(d.get("isTimeDimension") or d.get("isTimeDimensions"))
            if isinstance(t, dict):
                dims.append(
                    Dimension(
                        name=d["name"],
                        value=d["value"],
                        source=t.get("source"),
                        destination=t.get("destination"),
                        type_format=t.get("format"),
                        is_time=is_time,
                        format=d.get("format"),
                    )
                )
            else:
                dims.append(Dimension(name=d["name"], value=d["value"], type_name=t, is_time=is_time, format=d.get("format")))
        return cls(
            name=fact.get("name"),
            dimensions=tuple(dims),
            file_type=spec.get("type"),
            compression=spec.get("compression"),
            raw=spec,
        )

    @classmethod
    def from_json(cls, text: str) -> FactSpec:
        return cls.from_dict(json.loads(text))

    @property
    def names(self) -> list[str]:
        return [d.name for d in self.dimensions]

    @property
    def paths(self) -> list[str]:
        return [d.value for d in self.dimensions]

    @property
    def time_dimension(self) -> Dimension | None:
        times = [d for d in self.dimensions if d.is_time]
        return times[0] if times else None

    @property
    def group_dimensions(self) -> list[Dimension]:
        return [d for d in self.dimensions if not d.is_time]

    def source_paths(self) -> list[str]:
        """Paths that read the input record rather than an earlier output."""
        out, earlier = [], set()
        for d in self.dimensions:
            if d.value.split(".")[0].lower() not in earlier:
                out.append(d.value)
            earlier.add(d.name.lower())
        return out

    def first_error(self, schema: StructType | None = None) -> SpecError | None:
        """The first rule this spec breaks against an input ``schema``, or None."""
        for d in self.dimensions:
            if d.source is not None and d.source != "duration":
                return SpecError("unknown_source", f"column {d.name!r} has unknown type source {d.source!r}")
        times = [d.name for d in self.dimensions if d.is_time]
        if len(times) > 1:
            return SpecError("two_time_columns", f"more than one time column: {times}")
        seen: set[str] = set()
        for d in self.dimensions:
            if d.name in seen:
                return SpecError("repeated_name", f"output name {d.name!r} is repeated")
            seen.add(d.name)
        for d in self.dimensions:
            if d.name in RESERVED_NAMES:
                return SpecError("reserved_name", f"output name {d.name!r} is reserved")
        if schema is not None:
            earlier: set[str] = set()  # each is a plain value without fields
            for d in self.dimensions:
                if not _path_exists(schema, d.value, earlier):
                    return SpecError("missing_path", f"path {d.value!r} of column {d.name!r} is in no record")
                earlier.add(d.name.lower())
        return None

    def validate(self, schema: StructType | None = None) -> FactSpec:
        """Raise ``SpecError`` for the first broken rule; return the spec otherwise."""
        error = self.first_error(schema)
        if error is not None:
            raise error
        return self


def _path_exists(schema: StructType, path: str, earlier_outputs: set[str]) -> bool:
    """Whether a path leads to a value; one through an array of structs gives an array."""
    segments = path.split(".")
    if segments[0].lower() in earlier_outputs:
        return len(segments) == 1
    current: Any = schema
    for segment in segments:
        while isinstance(current, ArrayType):
            current = current.elementType
        if not isinstance(current, StructType):
            return False
        match = [f for f in current.fields if f.name.lower() == segment.lower()]
        if not match:
            return False
        current = match[0].dataType
    return True


def spec_error_code(spec_json: str, schema: StructType | None) -> str | None:
    """The rule code a spec text breaks, or None when it is usable."""
    error = FactSpec.from_json(spec_json).first_error(schema)
    return None if error is None else error.rule
