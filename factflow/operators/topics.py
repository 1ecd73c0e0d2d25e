"""What customers call about, from the JSON that agents' systems put into the detail field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.functions.convert import strip_space
from factflow.functions.jsontext import is_json_object_text
from factflow.operators.calls import call_view


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def daily_contact_topics(calls: DataFrame) -> DataFrame:
    """Per UTC day and topic: records that name it as their reason, as a tag, and in either place.

    A detail counts when all of it is one JSON object without repeated keys.
    Its reason is ``motivo``, if that is a string; its tags are the strings in
    ``tags``, if that is an array. A tag that a record repeats counts once.
    """
    rows = call_view(calls, ["day", "detail"], valid_time=True, not_null=["detail"], distinct=True)
    # Parsing to a variant refuses objects with a repeated key at any depth.
    parsed = rows.select("day", F.when(is_json_object_text(F.col("detail")), F.try_parse_json(strip_space(F.col("detail")))).alias("v"))
    reason = F.try_variant_get("v", "$.motivo", "variant")
    tags = F.filter(F.try_variant_get("v", "$.tags", "array<variant>"), _is_text)
    named = parsed.where("v is not null").select(
        "day",
        F.when(_is_text(reason), F.array(reason.cast("string"))).otherwise(F.array().cast("array<string>")).alias("reasons"),
        F.coalesce(F.transform(tags, lambda t: t.cast("string")), F.array().cast("array<string>")).alias("tags"),
    )
    topics = named.select("*", F.explode(F.array_union("reasons", "tags")).alias("topic"))
    return topics.groupBy("day", "topic").agg(
        F.count_if(F.array_contains("reasons", F.col("topic"))).alias("as_reason"),
        F.count_if(F.array_contains("tags", F.col("topic"))).alias("as_tag"),
        F.count(F.lit(1)).alias("calls"),
    )
