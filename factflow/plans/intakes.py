"""One load over all ways in which call records come in.

Delivered records, lines of landed files and whole landed documents become one
table of records with the fields that the specs read. From it come one export
and one daily rollup, so a day's published counts hold the records of all
three, and reading them twice cannot count a day in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.functions.convert import strip_space
from factflow.functions.jsontext import is_json_object_text, json_record_columns
from factflow.operators.project import project_fact
from factflow.plans.pipeline import PublishResult, export_fact, publish_rollup, write_load_report
from factflow.sources.landing import document_elements
from factflow.spec import FactSpec

JSON_NAME = r"\.json(\.gz)?$"


def load_intakes(
    spark: SparkSession,
    records: DataFrame,
    lines: DataFrame,
    documents: DataFrame,
    export_spec: FactSpec,
    publish_spec: FactSpec,
    published_path: str,
    out_dir: str,
) -> PublishResult:
    """Export one fact of all intakes and publish their daily rollup into ``published_path``.

    ``lines`` has file_path, line_no and line, of which only files named
    ``.json`` or ``.json.gz`` are read; ``documents`` has file_path and body.
    Under ``out_dir`` come ``records``, the gzip ``export``, lines and documents
    that are not valid JSON in ``quarantine_lines`` and
    ``quarantine_documents``, and ``load_report`` with the number of records
    left out of the rollup for want of a valid time. Only the days in the load
    are replaced, so a second run changes nothing.
    """
    paths = list(dict.fromkeys([*export_spec.source_paths(), *publish_spec.source_paths()]))

    text = strip_space(F.col("line"))
    landed = lines.where(F.col("file_path").rlike(JSON_NAME) & (text != "")).withColumn("ok", is_json_object_text(F.col("line")))
    landed.where(~F.col("ok")).select("file_path", "line_no", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine_lines")
    elements, bad = document_elements(documents)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine_documents")

    from_lines = landed.where("ok").select(*json_record_columns(text, paths))
    from_documents = elements.select(*json_record_columns(F.col("text"), paths))
    delivered = records.select(*dict.fromkeys(path.split(".")[0] for path in paths))
    together = delivered.unionByName(from_lines, allowMissingColumns=True).unionByName(from_documents, allowMissingColumns=True)
    together.write.mode("overwrite").parquet(f"{out_dir}/records")

    stored = spark.read.schema(together.schema).parquet(f"{out_dir}/records")
    export_fact(project_fact(stored, export_spec), f"{out_dir}/export")
    result = publish_rollup(project_fact(stored, publish_spec), publish_spec, published_path)
    write_load_report(spark, result, f"{out_dir}/load_report")
    return result
