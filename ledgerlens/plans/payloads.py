"""Payload jobs: quasi-JSON record text (``data``) and JSON bodies (``body``)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.jsontext import (
    CLEANUP_RULES, RECORD_FIELDS, python_records, repaired_records, replace_chain,
)
from ledgerlens.sources.tables import read_table

BODY_SCHEMA = "field1 string, field2 int, field3 array<string>"
RECORD_SPLIT = "}, {"
RECORD = f"struct<{', '.join(f'{f}: string' for f in RECORD_FIELDS)}>"
STRICT_JSON = {"allowSingleQuotes": "false"}


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quasi_json_payloads")


def quasi_json_split_records(spark: SparkSession, tables_dir: str, delimiter: str = RECORD_SPLIT) -> DataFrame:
    """One row per piece of ``data`` split on a literal delimiter, with its position."""
    p = read_payloads(spark, tables_dir)
    pieces = F.split(F.col("data"), re.escape(delimiter), -1)
    return p.select("id_payload", F.posexplode(pieces).alias("pos", "piece")).select(
        "id_payload", F.col("pos").cast("int"), "piece")


def regex_cleanup_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``data`` with whole-word None/True/False lowered to JSON and quote runs collapsed."""
    p = read_payloads(spark, tables_dir)
    return p.select("id_payload", replace_chain("data", CLEANUP_RULES).alias("cleaned"))


def _record_rows(parsed: DataFrame) -> DataFrame:
    """One row for each of ``records``; one row of nulls with ``valid`` false where they are null."""
    unread = F.array(F.lit(None).cast(RECORD))
    valid = F.col("records").isNotNull()
    rows = parsed.select("id_payload", valid.alias("valid"), F.posexplode(F.coalesce("records", unread)).alias("pos", "r"))
    return rows.select("id_payload", F.when(F.col("valid"), F.col("pos")).alias("pos"),
                       *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS], "valid")


def quasi_json_repair_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair ``data`` into JSON and emit one row per record; flag rows that still fail.

    A null, ``None`` or ``[]`` text has no records; text that does not parse
    after repair gives one row with null fields and ``valid`` false.
    """
    data = F.col("data")
    nothing = data.isNull() | (F.trim(data) == F.lit("None"))
    records = F.when(nothing, F.array().cast(f"array<{RECORD}>")).otherwise(repaired_records(data, RECORD))
    return _record_rows(read_payloads(spark, tables_dir).select("id_payload", records.alias("records")))


def quasi_json_strict_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse ``data`` strictly as a Python literal of records; flag rows that do not parse."""
    parsed = read_payloads(spark, tables_dir).select("id_payload", python_records(F.col("data")).alias("p"))
    return _record_rows(parsed.select("id_payload", F.when(F.col("p.valid"), F.col("p.records")).alias("records")))


def one_object(text: str, members: str) -> Column:
    """``text`` as a struct of ``members`` if it is one JSON object and nothing else, else null.

    Inside brackets, text after the object is an error and a second object shows.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), f"array<struct<{members}>>", STRICT_JSON)
    return F.when(F.size(parsed) == 1, parsed[0])


def json_field_extract(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = ("field1", "field2", "field3")) -> DataFrame:
    """Named top-level members of ``body`` as text (strings unquoted, others as JSON)."""
    p = read_payloads(spark, tables_dir)
    parsed = one_object("body", ", ".join(f"{f}: string" for f in fields))
    return p.select("id_payload", *[parsed.getField(f).alias(f) for f in fields])


def payload_body_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of ``body.field3`` with field1, field2 and the position."""
    p = read_payloads(spark, tables_dir)
    # from_json also reads an object, list or number as text, so text members are checked by their own type.
    kinds = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.field1", "variant"))
    parsed = p.select("id_payload", one_object("body", BODY_SCHEMA).alias("b"), kinds.alias("kind"))
    return parsed.select(
        "id_payload", F.when(F.col("kind") == "STRING", F.col("b.field1")).alias("field1"), F.col("b.field2").alias("field2"),
        F.posexplode("b.field3").alias("pos", "element"),
    ).select("id_payload", "field1", "field2", F.col("pos").cast("int"), "element")


def _variant_schema_to_ddl(schema: str) -> str:
    """``schema_of_variant_agg`` text -> a DDL ``from_json`` accepts.

    Objects become structs, conflicting types (VARIANT) and decimals become
    text and double, and member names are quoted.
    """
    ddl = schema.replace("OBJECT<", "STRUCT<").replace("VARIANT", "STRING")
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    ddl = re.sub(r"(?<=[<,])\s*([^<>,:`\s]+):", lambda m: f" `{m.group(1)}`:", ddl)
    return ddl


def payload_json_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer one schema over every ``body`` and promote its top-level members to columns.

    The schema is merged by a distributed aggregate (``schema_of_variant_agg``);
    only the schema text reaches the driver.
    """
    p = read_payloads(spark, tables_dir)
    body = F.try_parse_json("body")
    # A list or a number among the bodies has no members to add.
    objects = p.select(F.when(F.schema_of_variant(body).startswith("OBJECT<"), body).alias("body"))
    schema = objects.where(F.col("body").isNotNull()).select(F.schema_of_variant_agg("body").alias("s")).first()["s"]
    if not schema or not schema.startswith("OBJECT<"):
        return p.select("id_payload")
    ddl = _variant_schema_to_ddl(schema)
    parsed = p.select("id_payload", F.from_json(F.col("body"), ddl, STRICT_JSON).alias("b"))
    return parsed.select("id_payload", "b.*")
