"""Projections that turn nested records into a flat fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from factflow.functions import convert as cv
from factflow.spec import Dimension, FactSpec


def _type_name(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, FloatType):
        return "float"
    if isinstance(dtype, DoubleType):
        return "double"
    return dtype.simpleString()


def extract_paths(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Lift dotted paths to named top-level columns, adding or replacing them.

    Paths resolve case-insensitively; a path missing from the schema raises
    an analysis error naming it.
    """
    return df.withColumns({name: F.col(path) for name, path in columns})


def keep_declared(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named columns, in the given order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def convert_dimension(dim: Dimension, value: Column, source_type: str) -> Column:
    """The fact value of one column: the conversion chosen by its declared type."""
    kind = dim.fact_kind
    if kind == "float":
        return cv.cast_float(value, source_type)
    if kind == "long":
        return cv.cast_long(value, source_type)
    if kind == "duration_long":
        return cv.duration_seconds(value.cast("string"), dim.type_format or "HH:mm:ss.SSS")
    if kind == "duration_text":
        return cv.duration_text(value)
    return cv.cast_text(value)


_KIND_TYPES = {"float": "float", "long": "bigint", "duration_long": "bigint"}


def fact_columns(df: DataFrame, spec: FactSpec) -> list[Column]:
    """The fact's columns as expressions over ``df``, in spec order.

    Columns apply in declaration order: a path whose root names an earlier
    output reads that output's value, which hides any source column of the
    same name. Earlier outputs are substituted into later expressions, so the
    whole fact is one projection that Catalyst compiles into the scan stage.
    """
    spec.validate(df.schema)
    outputs: dict[str, tuple[Column, str]] = {}
    cols = []
    for dim in spec.dimensions:
        root, *rest = dim.value.split(".")
        if root.lower() in outputs:
            value, source_type = outputs[root.lower()]
            for segment in rest:
                value = value.getField(segment)
        else:
            value = F.col(dim.value)
            source_type = _type_name(df.select(value).schema.fields[0].dataType)
        converted = convert_dimension(dim, value, source_type)
        outputs[dim.name.lower()] = (converted, _KIND_TYPES.get(dim.fact_kind, "string"))
        cols.append(converted.alias(dim.name))
    return cols


def project_fact(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Apply a whole spec in declaration order, keeping every row."""
    return df.select(*fact_columns(df, spec))


def dimension_columns(fact: DataFrame, spec: FactSpec, time_name: str = "event_time") -> DataFrame:
    """The fact's parsed event time and its grouping columns in declared types.

    The time column is parsed with its pattern as a UTC instant and left out
    of the grouping columns. ``long``, ``float`` and ``double`` are honoured;
    any other declared type is text.
    """
    time_dim = spec.time_dimension
    cols = []
    if time_dim is not None:
        cols.append(cv.parse_event_time(F.col(f"`{time_dim.name}`").cast("string"), time_dim.format).alias(time_name))
    types = dict((f.name, _type_name(f.dataType)) for f in fact.schema.fields)
    for dim in spec.group_dimensions:
        c = F.col(f"`{dim.name}`")
        src = types.get(dim.name, "string")
        declared = dim.declared_type
        if declared == "long":
            c = cv.cast_long(c, src)
        elif declared == "float":
            c = cv.cast_float(c, src)
        elif declared == "double":
            c = cv.cast_double(c, src)
        elif src != "string":
            c = c.cast("string")
        cols.append(c.alias(dim.name))
    return fact.select(*cols)
