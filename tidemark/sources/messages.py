"""Decoding raw message envelopes: UTF-8 JSON bodies with declared record schemas.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's
JSON type, so every declared field is checked strictly: a number sent as a
string, a fraction for an integer, or an integer out of range marks the
message corrupt instead of being coerced.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARENT_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("content", T.StringType()),
])
CHILD_RECORD = T.StructType([
    T.StructField("parent_id", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("value", T.IntegerType()),
])
# Record schema per topic, and the field a record cannot do without.
TOPIC_RECORDS = {"demo": (PARENT_RECORD, "id"), "demo-related": (CHILD_RECORD, "parent_id")}

# ISO-8601 date-time with an offset; the fraction may have any number of digits.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:[.,](\d+))?(Z|[+-]\d{2}:?\d{2})$"

END_OF_TEXT = "end of text"

STATUS_OK, STATUS_INCOMPLETE, STATUS_CORRUPT = "ok", "incomplete", "corrupt"


def body_text(body: Column) -> Column:
    """The body as text: a leading UTF-8 byte-order mark is dropped; null if not valid UTF-8."""
    stripped = F.when(F.substring(body, 1, 3) == F.unhex(F.lit("EFBBBF")),
                      F.substring(body, 4, 2147483647)).otherwise(body)
    text = stripped.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null."""
    # The parser stops after the first value, so the text is read as the first item of an array
    # whose second item is a marker: anything else in the text breaks or shifts that array.
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT}"]')))
    first = F.try_variant_get(items, "$[0]", "variant")
    is_object = F.startswith(F.schema_of_variant(first), F.lit("OBJECT<"))
    return F.when(is_object & (F.try_variant_get(items, "$[1]", "string") == END_OF_TEXT), first)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset as an instant; digits beyond microseconds are cut."""
    day = F.regexp_extract(text, ISO_INSTANT, 1)
    clock = F.regexp_extract(text, ISO_INSTANT, 2)
    frac = F.rpad(F.substring(F.regexp_extract(text, ISO_INSTANT, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(text, ISO_INSTANT, 4)
    zone = F.when(zone == "Z", F.lit("+00:00")).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(F.regexp_replace(zone, ":", ""), 4, 2)))
    normal = F.concat(day, F.lit("T"), clock, F.lit("."), frac, zone)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_INSTANT), parsed)


def _field(v: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one declared field: ok is false when its JSON type is wrong."""
    raw = F.variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    present = raw.isNotNull() & (kind != F.lit("VOID"))
    if isinstance(dtype, T.StringType):
        ok = ~present | (kind == F.lit("STRING"))
        value = F.when(present & ok, F.variant_get(raw, "$", "string"))
    elif isinstance(dtype, T.IntegerType):
        as_int = F.try_variant_get(raw, "$", "int")
        ok = ~present | ((kind == F.lit("BIGINT")) & as_int.isNotNull())
        value = F.when(present & ok, as_int)
    elif isinstance(dtype, T.TimestampType):
        text = F.variant_get(raw, "$", "string")
        parsed = parse_instant(text)
        ok = ~present | ((kind == F.lit("STRING")) & parsed.isNotNull())
        value = F.when(present & ok, parsed)
    else:
        raise TypeError(f"no decoder for {dtype}")
    return value, ok


def decode_records(messages: DataFrame, records=None) -> DataFrame:
    """Decode each message by its topic's record schema and give it a status.

    ``corrupt``: body null, empty, not UTF-8, not one JSON object, a declared
    field of the wrong JSON type or an unparseable date (all payload null).
    ``incomplete``: the record's required id is missing or null.  Otherwise
    ``ok``.  Field names are case-sensitive and undeclared fields ignored.
    Adds one column per declared field of every topic, and ``status``.
    """
    records = records or TOPIC_RECORDS
    text = body_text(F.col("body"))
    v = json_object(text)
    df = messages.withColumn("_v", v)
    status = None
    fields_out: dict[str, Column] = {}
    all_fields = {}
    for topic, (schema, _) in records.items():
        for f in schema.fields:
            all_fields.setdefault(f.name, f.dataType)
    for topic, (schema, required) in records.items():
        is_topic = F.col("topic") == F.lit(topic)
        oks, values = [], {}
        for f in schema.fields:
            value, ok = _field(F.col("_v"), f.name, f.dataType)
            values[f.name] = value
            oks.append(ok)
        all_ok = F.col("_v").isNotNull()
        for ok in oks:
            all_ok = all_ok & ok
        topic_status = F.when(~all_ok, F.lit(STATUS_CORRUPT)) \
            .when(values[required].isNull(), F.lit(STATUS_INCOMPLETE)).otherwise(F.lit(STATUS_OK))
        status = F.when(is_topic, topic_status) if status is None else status.when(is_topic, topic_status)
        for name, value in values.items():
            fields_out[name] = F.when(is_topic & all_ok, value) if name not in fields_out \
                else fields_out[name].when(is_topic & all_ok, value)
    df = df.withColumn("status", status.otherwise(F.lit(STATUS_CORRUPT)))
    for name, dtype in all_fields.items():
        df = df.withColumn(name, fields_out[name].cast(dtype))
    return df.drop("_v")
