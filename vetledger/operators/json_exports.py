"""JSON exports of unforeseen shape: keep every field that the raw tables do not declare, and set malformed lines aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECLARED = ("id", "clinic_id", "record_num", "created_at")


def _parsed(lines: DataFrame) -> DataFrame:
    # As the only element of a list, an object with anything after it does not parse.
    listed = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    one = F.schema_of_variant(listed).startswith("ARRAY<OBJECT") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return lines.withColumn("parsed", F.when(one, F.from_json("line", "map<string,string>")))


def undeclared_fields(lines: DataFrame) -> DataFrame:
    """The catch-all table of ``lines (source_table, line)``: one row per well-formed line, with its undeclared fields.

    Fields are sorted by name; a JSON null counts as absent. Texts stay unchanged,
    other values become their JSON text. Lines without such fields give no row.
    """
    extra = F.map_filter("parsed", lambda name, value: ~name.isin(*DECLARED) & value.isNotNull())
    fields = F.array_sort(F.transform(F.map_entries(extra), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value"))))
    return _parsed(lines).where("parsed is not null").select(
        "source_table", F.col("parsed")["id"].try_cast("bigint").alias("row_id"), F.col("parsed")["clinic_id"].alias("clinic_id"),
        F.col("parsed")["record_num"].alias("record_id"), fields.alias("fields")).where(F.size("fields") > 0)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no JSON object, text unchanged."""
    return _parsed(lines).where("parsed is null").select("source_table", "line")


def field_rows(catch_all: DataFrame) -> DataFrame:
    """One row per field of the catch-all table."""
    return catch_all.select("source_table", "row_id", "clinic_id", "record_id", F.inline("fields"))
