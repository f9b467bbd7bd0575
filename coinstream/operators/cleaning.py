"""Turn extracted snapshot records into the clean, typed snapshot table.

The steps mirror what a careful reader of the export must do: coerce the eight numeric fields
(junk becomes 0 rather than discarding the load), note which expected fields were absent,
parse the collection time, drop records whose time does not parse, and value the coins.
Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.functions.numeric import coerce_count, coerce_double, is_numeric
from coinstream.functions.timefmt import parse_wire_time
from coinstream.operators.scan import number_rows
from coinstream.session import ensure_checkpoint_dir
from coinstream.sources.snapshot_export import CART_FIELD_ALTERNATES, STRICT_JSON, extract_records

# Box number -> coin face value in pesos and its name, for boxes 1 to 3.
DENOMINATIONS = [(1, 50, "50 pesos"), (2, 200, "200 pesos"), (3, 1000, "1000 pesos")]
FACE_VALUES = {box: value for box, value, _ in DENOMINATIONS}

# Wire field -> clean column, for the four cumulative counts.
COUNT_FIELDS = [
    ("conteo_global", "count_total"),
    ("conteo_caja1", "count_1"),
    ("conteo_caja2", "count_2"),
    ("conteo_caja3", "count_3"),
]
# Wire field -> clean column, for the three weights (grams) and the error count.
MEASURE_FIELDS = [
    ("caja1", "weight_1"),
    ("caja2", "weight_2"),
    ("caja3", "weight_3"),
    ("errores_clasificacion", "errors"),
]
NUMERIC_FIELDS = COUNT_FIELDS + MEASURE_FIELDS
TIME_FIELD = "fecha_hora_recoleccion"
EXPECTED_FIELDS = [w for w, _ in COUNT_FIELDS] + [w for w, _ in MEASURE_FIELDS] + [TIME_FIELD]



def _field(name: str) -> Column:
    return F.col("fields").getItem(name)


def coerce_numeric(records: DataFrame) -> DataFrame:
    """The eight numeric fields as numbers: counts truncated to bigint, measures as double."""
    return records.select(
        "device_id",
        "push_id",
        "position",
        *[coerce_count(_field(w)).alias(c) for w, c in COUNT_FIELDS],
        *[coerce_double(_field(w)).alias(c) for w, c in MEASURE_FIELDS],
    )


def coerced_cells(fields: Column) -> Column:
    """How many of the eight numeric fields hold a non-null value that is not numeric."""
    flags = [
        F.when(fields.getItem(w).isNotNull() & ~is_numeric(fields.getItem(w)), 1).otherwise(0)
        for w, _ in NUMERIC_FIELDS
    ]
    total = flags[0]
    for flag in flags[1:]:
        total = total + flag
    return total


def ensure_columns(records: DataFrame) -> DataFrame:
    """Which expected fields each record lacks, and how many counts, measures and times get defaults."""
    missing = F.filter(
        F.array(*[F.lit(name) for name in EXPECTED_FIELDS]),
        lambda name: ~F.map_contains_key(F.col("fields"), name),
    )
    count_names = F.array(*[F.lit(w) for w, _ in COUNT_FIELDS])
    measure_names = F.array(*[F.lit(w) for w, _ in MEASURE_FIELDS])
    return records.select(
        "device_id",
        "push_id",
        "position",
        missing.alias("missing"),
        F.size(F.array_intersect(missing, count_names)).cast("int").alias("filled_counts"),
        F.size(F.array_intersect(missing, measure_names)).cast("int").alias("filled_measures"),
        F.array_contains(missing, TIME_FIELD).alias("no_time"),
    )


def parse_event_time(records: DataFrame) -> DataFrame:
    """The collection time of each record: raw text when it is a JSON string, and its parsed value.

    Whether the value is a JSON string is read from the record's own JSON type information,
    so a number or an object under the time key gives a null raw value.
    """
    raw = _field(TIME_FIELD)
    typed = F.try_parse_json(F.col("record"))
    is_text = F.call_function(
        "schema_of_variant", F.call_function("variant_get", typed, F.lit(f"$.{TIME_FIELD}"))
    ) == F.lit("STRING")
    return records.select(
        "device_id",
        "push_id",
        "position",
        F.when(is_text, raw).alias("raw"),
        parse_wire_time(raw).alias("ts"),
    )


def _cart_field(record: Column, name: str, kind: str) -> Column:
    """A cart field of the record's JSON text, from the wire name or else the alternate spelling.

    Read with its type, so that text such as "true" or "2" is not taken for a boolean or a number.
    """
    spellings = (name, CART_FIELD_ALTERNATES[name])
    return F.coalesce(*[F.from_json(record, f"{s} {kind}", STRICT_JSON)[s] for s in spellings])


def typed_records(records: DataFrame) -> DataFrame:
    """Every extracted record with typed counts, measures, time and cart fields (no row dropped)."""
    fields = F.col("fields")
    return records.select(
        "device_id",
        "push_id",
        "position",
        parse_wire_time(_field(TIME_FIELD)).alias("ts"),
        F.map_contains_key(fields, TIME_FIELD).alias("has_time_key"),
        *[coerce_count(_field(w)).alias(c) for w, c in COUNT_FIELDS],
        *[coerce_double(_field(w)).alias(c) for w, c in MEASURE_FIELDS],
        _cart_field(F.col("record"), "posicion_carro", "int").alias("cart_position"),
        _cart_field(F.col("record"), "movimiento_carro", "boolean").alias("cart_moving"),
    )


def drop_undated(typed: DataFrame) -> DataFrame:
    """Keep records whose time parsed; a device that never sends the time field keeps all its records.

    The per-device flag is a partial aggregate (one row per device) joined back, so it never
    gathers a device's rows into one task.
    """
    dated_devices = typed.groupBy("device_id").agg(F.bool_or("has_time_key").alias("_sends_time"))
    flagged = typed.join(dated_devices, "device_id", "left")
    return flagged.where(F.col("ts").isNotNull() | ~F.col("_sends_time")).drop("_sends_time")


def value_columns(prefix: str = "count_") -> list[Column]:
    """Money per box and in total from the box counts: 50, 200 and 1000 pesos per coin."""
    per_box = [
        F.try_multiply(F.col(f"{prefix}{box}"), F.lit(FACE_VALUES[box]).cast("long")).alias(f"value_{box}")
        for box in (1, 2, 3)
    ]
    total = F.try_add(
        F.try_add(
            F.try_multiply(F.col(f"{prefix}1"), F.lit(50).cast("long")),
            F.try_multiply(F.col(f"{prefix}2"), F.lit(200).cast("long")),
        ),
        F.try_multiply(F.col(f"{prefix}3"), F.lit(1000).cast("long")),
    ).alias("value_total")
    return [*per_box, total]


def with_values(snapshots: DataFrame) -> DataFrame:
    """Replace or add value_1..3 and value_total computed from the row's own counts."""
    kept = [c for c in snapshots.columns if c not in ("value_1", "value_2", "value_3", "value_total")]
    return snapshots.select(*kept, *value_columns())


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's shared checkpoint folder.

    Used where several branches read one expensive result. The typed records, for example, feed
    numbering, the per-device date flag and their joins; reading them back from the checkpoint
    parses every JSON body exactly once, and a lost executor re-reads the checkpoint instead of
    re-parsing the export.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def clean_snapshots(pushes: DataFrame) -> DataFrame:
    """The clean snapshot table from raw pushes: extract, type, number, drop undated, value.

    seq numbers each device's extracted records from 1 in (push_id, position) order before
    undated records are dropped, so a record keeps its number whatever happens to its
    neighbours.
    """
    return clean_typed(materialize(typed_records(extract_records(pushes))))


def clean_typed(typed: DataFrame) -> DataFrame:
    """The clean snapshot table from typed records (see :func:`clean_snapshots`)."""
    numbered = number_rows(typed, ["device_id"], ["push_id", "position"], "seq")
    kept = drop_undated(numbered)
    return with_values(kept).select(
        "device_id",
        "seq",
        "push_id",
        "position",
        "ts",
        "count_total",
        "count_1",
        "count_2",
        "count_3",
        "weight_1",
        "weight_2",
        "weight_3",
        "errors",
        "cart_position",
        "cart_moving",
        "value_1",
        "value_2",
        "value_3",
        "value_total",
    )
