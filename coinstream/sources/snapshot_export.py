"""Read the raw export of pushed snapshot nodes and pull the snapshot records out of it.

Each push is a node of a hosted JSON store: usually one record (an object), sometimes a list of
records mixed with other values, sometimes junk. Parsing stays inside Spark's JSON reader
(``from_json``) with strict options, so no Python touches a body. Every field is kept as raw
text first; typing happens in the cleaning operators, where junk becomes 0 instead of failing
the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.sources.tables import read_table

# Strict JSON: no single quotes, no NaN/Infinity literals, no leading zeros, no unquoted names.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

# The eleven fields a machine writes into every snapshot record, in wire order.
WIRE_FIELDS = [
    "conteo_global",
    "fecha_hora_recoleccion",
    "caja1",
    "caja2",
    "caja3",
    "conteo_caja1",
    "conteo_caja2",
    "conteo_caja3",
    "errores_clasificacion",
    "posicion_carro",
    "movimiento_carro",
]

# Readers in the field accept these spellings of the two cart fields when the wire name is absent.
CART_FIELD_ALTERNATES = {"posicion_carro": "Posicion_Carro", "movimiento_carro": "Movimiento_carro"}

_JSON_SPACE = " \t\r\n"


def _as_string_array(text: Column) -> Column:
    return F.from_json(text, "array<string>", STRICT_JSON)


def _as_field_map(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", STRICT_JSON)


def _element_types(text: Column) -> Column:
    values = F.from_json(text, "array<variant>", STRICT_JSON)
    return F.transform(values, lambda v: F.call_function("schema_of_variant", v))


def classify_body(body: Column) -> Column:
    """The JSON type of a whole body: object, array, string, number, boolean, null, invalid or missing.

    A lenient parser ignores text after a complete value. A body is valid when it parses as the one
    element of an array and as the one value of an object: no trailing text can close both.
    """
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    single = _as_string_array(F.concat(F.lit("["), body, F.lit("]")))
    member = _as_field_map(F.concat(F.lit('{"v":'), body, F.lit("}")))
    valid = single.isNotNull() & (F.size(single) == 1) & member.isNotNull() & (F.size(member) == 1)
    first = F.substring(trimmed, 1, 1)
    return (
        F.when(body.isNull(), F.lit("missing"))
        .when(~valid, F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(trimmed.isin("true", "false"), F.lit("boolean"))
        .when(trimmed == "null", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def unique_pushes(pushes: DataFrame) -> DataFrame:
    """One row per push_id; repeated rows of a push are copies of each other.

    Pushes are dealt by their id first. Otherwise each task would sort the bodies of all that it reads,
    which takes many times the size of the compressed file.
    """
    return pushes.repartition("push_id").dropDuplicates(["push_id"])


def read_snapshot_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read the push export with its declared schema and classify each pushed node's body."""
    return classify_pushes(read_table(spark, root, "snapshot_pushes"))


def classify_pushes(pushes: DataFrame) -> DataFrame:
    """Per distinct push: JSON kind of the body, array length and body length in code points."""
    kinds = unique_pushes(pushes).withColumn("kind", classify_body(F.col("body")))
    return kinds.select(
        "device_id",
        "push_id",
        "received_at",
        "kind",
        F.when(F.col("kind") == "array", F.size(_as_string_array(F.col("body")))).cast("int").alias("items"),
        F.length("body").cast("int").alias("chars"),
    )


def extract_records(pushes: DataFrame, unique: bool = False) -> DataFrame:
    """Every snapshot record of every distinct push, with its fields as a map of raw text.

    An object body is one record at position 0. An array body yields each element that is an
    object, at its position in the array; nested lists and scalars are skipped. Anything else
    yields nothing. Columns: device_id, push_id, received_at, position, fields (raw text
    per key) and record (the record's JSON text). Pass ``unique`` when the pushes are already
    one row per push_id.
    """
    distinct = pushes if unique else unique_pushes(pushes)
    kinds = distinct.select(
        "device_id", "push_id", "received_at", "body", classify_body(F.col("body")).alias("kind")
    )
    nodes = kinds.where(F.col("kind").isin("object", "array")).select(
        "device_id",
        "push_id",
        "received_at",
        F.when(F.col("kind") == "object", F.array(F.col("body")))
        .otherwise(_as_string_array(F.col("body")))
        .alias("items"),
        F.when(F.col("kind") == "array", _element_types(F.col("body"))).alias("types"),
    )
    items = nodes.select(
        "device_id", "push_id", "received_at", "types", F.posexplode("items").alias("position", "item")
    )
    # A string element can hold the text of an object; its JSON type tells them apart. Bodies with
    # repeated keys have no types and are judged by their text.
    looks_like_object = F.substring(F.btrim("item", F.lit(_JSON_SPACE)), 1, 1) == "{"
    is_object = F.get("types", F.col("position")).startswith("OBJECT")
    records = items.where(looks_like_object & F.coalesce(is_object, F.lit(True)))
    return records.select(
        "device_id",
        "push_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        _as_field_map(F.col("item")).alias("fields"),
        F.col("item").alias("record"),
    )


def flatten_records(pushes: DataFrame) -> DataFrame:
    """One row per extracted record: its push, position, number of keys and sorted key names."""
    records = extract_records(pushes)
    return records.select(
        "device_id",
        "push_id",
        "position",
        F.size("fields").cast("int").alias("n_keys"),
        F.array_sort(F.map_keys("fields")).alias("keys"),
    )


def wire_field(fields: Column, name: str) -> Column:
    """Raw text of a wire field, falling back to the alternate spelling when the key is absent."""
    value = fields.getItem(name)
    alternate = CART_FIELD_ALTERNATES.get(name)
    if alternate is None:
        return value
    return F.when(F.map_contains_key(fields, name), value).otherwise(fields.getItem(alternate))


def extra_keys(fields: Column) -> Column:
    """Keys outside the wire fields, sorted; an alternate cart spelling is extra only beside the wire name."""
    keys = F.map_keys(fields)
    known = F.array(*[F.lit(k) for k in WIRE_FIELDS])
    extras = F.array_except(keys, known)
    for wire, alternate in CART_FIELD_ALTERNATES.items():
        used_as_fallback = ~F.map_contains_key(fields, wire)
        extras = F.when(used_as_fallback, F.array_remove(extras, alternate)).otherwise(extras)
    return F.array_sort(extras)


def records_to_table(pushes: DataFrame) -> DataFrame:
    """One row per record holding every wire field as raw text, plus the unknown keys."""
    records = extract_records(pushes)
    return records.select(
        "device_id",
        "push_id",
        "position",
        *[wire_field(F.col("fields"), name).alias(name) for name in WIRE_FIELDS],
        extra_keys(F.col("fields")).alias("extra_keys"),
    )
