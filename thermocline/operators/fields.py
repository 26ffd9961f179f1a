"""Which JSON fields and types messages really carry, beside the declared ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LOCATION_FIELDS

#: The fields of each level that decoding knows.
DECLARED = {
    "envelope": ["timestamp", "reading"],
    "reading": ["chip_id", "altitude", "pressure", "temperature", "location"],
    "location": [*LOCATION_FIELDS, "readme"],
}

_FIELDS = "map<string,variant>"


def object_fields(text: Column) -> Column:
    """Fields of a text that is one JSON object, else NULL."""
    # As an array's only element, a text with anything after the object is refused.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_FIELDS}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def _kind(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number"))


def _inner(fields: str, name: str) -> Column:
    """The fields of ``name``, which holds an object or the JSON text of one."""
    value = F.try_element_at(F.col(fields), F.lit(name))
    kind = _kind(value)
    return F.when(kind == "object", F.try_variant_get(value, "$", _FIELDS)).when(
        kind == "string", object_fields(F.try_variant_get(value, "$", "string")))


def field_profile(messages: DataFrame) -> DataFrame:
    """One row per ``level`` (envelope, reading, location), ``field`` and
    ``json_type`` in ``value`` of topic records: ``records``, ``first_seen``,
    ``last_seen`` and ``declared``.

    Names count as sent.  Values that are not UTF-8 text of one JSON object are
    ignored, as is an inner level with a repeated field name.  NaN is a number.
    A field that a message repeats counts once per type.
    """
    text = F.col("value").cast("string")
    envelope = messages.where(F.is_valid_utf8(text)).select("timestamp", object_fields(text).alias("envelope"))
    reading = envelope.where("envelope is not null").withColumn("reading", _inner("envelope", "reading"))
    levels = reading.withColumn("location", _inner("reading", "location"))

    def found(level: str) -> Column:
        entry = lambda e: F.struct(F.lit(level).alias("level"), e["key"].alias("field"), _kind(e["value"]).alias("json_type"))
        return F.coalesce(F.transform(F.map_entries(level), entry), F.array())

    fields = levels.select("timestamp", F.inline(F.array_distinct(F.concat(*map(found, DECLARED)))))
    known = F.lit(False)
    for level, names in DECLARED.items():
        known = known | ((F.col("level") == level) & F.col("field").isin(names))
    return fields.groupBy("level", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).withColumn("declared", known)
