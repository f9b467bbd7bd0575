"""Snapshot ingest and dashboard jobs, each a function of (spark, root) over the raw tables.

``root`` is the folder holding the raw Parquet tables. Every job reads the whole push export,
cleans it with the operators in :mod:`coinstream.operators`, and returns a DataFrame; jobs
that publish tables write them under the session's shared work folder and return the written
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.text import count_text, money_text
from coinstream.functions.timefmt import report_time
from coinstream.operators import boxes as box_ops
from coinstream.operators import cleaning, history, loadcell, repair, state
from coinstream.session import input_tag, work_path
from coinstream.sources import snapshot_export as export
from coinstream.sources.sinks import write_table
from coinstream.sources.tables import read_table


def _pushes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_pushes")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return export.extract_records(_pushes(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean snapshot table computed from the raw export."""
    return cleaning.clean_snapshots(_pushes(spark, root))


def repaired(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_monotonic(clean(spark, root))


def current(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's coverage, last row and greatest counts, summed up from the export without numbering its records."""
    records = export.extract_records(_pushes(spark, root), unique=True)  # copies go once the long bodies are left behind
    return state.state_of_records(cleaning.typed_records(records))


def latest(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's last repaired row, without its number."""
    return state.latest_repaired(current(spark, root))


# ---- reading and cleaning the export -------------------------------------------------------


def read_snapshot_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct push with the JSON kind of its body, array length and body length."""
    return export.read_snapshot_exports(spark, root)


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot records extracted from each push, with their key names."""
    return export.flatten_records(_pushes(spark, root))


def records_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Each record's wire fields as raw text plus its unknown keys."""
    return export.records_to_table(_pushes(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The eight numeric fields of every record made numeric."""
    return cleaning.coerce_numeric(_records(spark, root))


def ensure_columns(spark: SparkSession, root: str) -> DataFrame:
    """Expected fields each record lacks and the defaults they get."""
    return cleaning.ensure_columns(_records(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw and parsed collection time of every record."""
    return cleaning.parse_event_time(_records(spark, root))


def drop_undated(spark: SparkSession, root: str) -> DataFrame:
    """Records kept by the date rule, with their parsed time."""
    kept = cleaning.drop_undated(cleaning.typed_records(_records(spark, root)))
    return kept.select("device_id", "push_id", "position", "ts")


def with_values(spark: SparkSession, root: str) -> DataFrame:
    """Money per box and in total for every clean snapshot row, from its own counts."""
    return clean(spark, root).select("device_id", "seq", "value_1", "value_2", "value_3", "value_total")


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest job: raw export to the clean snapshot table, partitioned by collection date.

    Pushes that yield no record go to a quarantine table with their push_id and the JSON kind
    that made them unusable. Both tables are overwritten, so a rerun writes the same output.
    """
    out = work_path(spark, "snapshots", input_tag(root))
    pushes = _pushes(spark, root)
    # Records are extracted and typed once; the quarantine and the clean table both read them.
    typed = cleaning.materialize(cleaning.typed_records(export.extract_records(pushes)))
    write_table(quarantined_pushes(pushes, typed), f"{out}/quarantine")
    table = cleaning.clean_typed(typed).withColumn("date", F.to_date("ts"))
    written = write_table(table, f"{out}/clean", partition_by=["date"])
    return written.drop("date")


def quarantined_pushes(pushes: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Distinct pushes that yield no snapshot record, with the reason.

    ``records`` are the pushes' extracted records when already at hand (any frame with
    push_id); otherwise they are extracted here.
    """
    kinds = export.classify_pushes(pushes)
    extracted = records if records is not None else export.extract_records(pushes)
    has_records = extracted.select("push_id").distinct()
    empty = kinds.join(has_records, "push_id", "left_anti")
    reason = F.when(F.col("kind").isin("object", "array"), F.lit("no record in array")).otherwise(
        F.concat(F.lit("body is "), F.col("kind"))
    )
    return empty.select("device_id", "push_id", "received_at", "kind", reason.alias("reason"))


# ---- repaired history and current state ------------------------------------------------------


def repair_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Clean snapshots with counts and weights lifted to their running maximum and revalued."""
    return repaired(spark, root)


def device_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Money held, coins counted, records and latest errors per machine, after repair."""
    last = state.latest_repaired(current(spark, root), keep=("records",))
    return last.select("device_id", "records", "count_total", "value_total", "errors")


def latest_record(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's last repaired snapshot row in (ts, seq) order."""
    return state.latest_repaired(state.current_state(clean(spark, root)))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Record count and first and last collection time per machine."""
    return current(spark, root).select("device_id", "records", "first_ts", "last_ts")


def cart_status(spark: SparkSession, root: str) -> DataFrame:
    """Cart moving or stopped and its position, from each machine's latest record."""
    return state.cart_status(latest(spark, root))


def box_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Coins and money per box from each machine's latest repaired counts."""
    return box_ops.box_breakdown(latest(spark, root))


def with_denomination(spark: SparkSession, root: str) -> DataFrame:
    """The per-box breakdown with face value, name and display label."""
    return box_ops.with_denomination(box_ops.box_breakdown(latest(spark, root)))


def box_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each box's share of a machine's coins and money."""
    return box_ops.box_shares(box_ops.box_breakdown(latest(spark, root)))


def leading_box(spark: SparkSession, root: str) -> DataFrame:
    """The leading box by coins and by money per machine."""
    return box_ops.leading_box(box_ops.box_breakdown(latest(spark, root)))


def history_series(spark: SparkSession, root: str) -> DataFrame:
    """The ten plotted series per machine in long format, after repair."""
    return history.history_series(repaired(spark, root))


def chronological(spark: SparkSession, root: str) -> DataFrame:
    """Clean snapshots numbered in ascending time order per machine."""
    return history.chronological(clean(spark, root))


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Repaired history numbered newest first per machine."""
    return history.newest_first(repaired(spark, root))


def format_measures(spark: SparkSession, root: str) -> DataFrame:
    """Display text of each machine's current money, counts and weight."""
    return history.format_measures(latest(spark, root))


def format_times(spark: SparkSession, root: str) -> DataFrame:
    """Wire and report text of each snapshot's collection time."""
    return history.format_times(clean(spark, root))


def repair_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """How much the monotonic repair changed each machine's history, per column."""
    return repair.repair_adjustments(clean(spark, root))


def daily_collections(spark: SparkSession, root: str) -> DataFrame:
    """Coins and money each machine gained per calendar day."""
    return history.daily_collections(clean(spark, root))


def lifetime_collections(spark: SparkSession, root: str) -> DataFrame:
    """Coins and money each box really took in, counted on across restarts, written as a table."""
    out = work_path(spark, "lifetime_collections", input_tag(root))
    return write_table(box_ops.lifetime_collections(clean(spark, root)), out)


def weight_consistency(spark: SparkSession, root: str) -> DataFrame:
    """The grams that each snapshot adds to box 1 against its coins, flagging drift and mismatches."""
    return loadcell.weight_consistency(clean(spark, root))


def box_status_lines(spark: SparkSession, root: str) -> DataFrame:
    """Coins, money and weight of every box in each machine's current status, with a line of text."""
    return box_ops.box_status_lines(state.latest_unrepaired(current(spark, root)))


def with_place(machines: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each machine's city and its site in one spelling; 'unknown' where the register has none."""
    register = devices.select("device_id", F.col("site").alias("_site"), F.col("city").alias("_city"), F.lit(True).alias("_registered"))
    site = F.lower(F.regexp_replace(F.regexp_replace(F.col("_site"), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    registered = F.col("_registered").isNotNull()
    return machines.join(register, "device_id", "left").select(
        *machines.columns, F.when(registered, F.col("_city")).otherwise(F.lit("unknown")).alias("city"),
        F.when(registered & site.isNotNull() & (site != ""), site).otherwise(F.lit("unknown")).alias("site"))


def site_value_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Money and coins held, totalled per site, per city and overall."""
    normalized = with_place(device_kpis(spark, root), read_table(spark, root, "devices"))
    rolled = normalized.rollup("city", "site").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("devices"),
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("value_total", "count_total")],
    )
    level = F.when(F.col("_gid") == 0, F.lit("site")).when(F.col("_gid") == 1, F.lit("city")).otherwise(F.lit("all"))
    return rolled.select(
        level.alias("level"), "city", "site", "devices", *[F.col(c).try_cast("long").alias(c) for c in ("value_total", "count_total")]
    )


# ---- whole dashboard, report and validation jobs ---------------------------------------------


def dashboard_table(snapshots: DataFrame) -> DataFrame:
    """One row per machine: coverage, cart state, money, coins, errors, leading boxes, weight.

    Everything is read off the last row of the repaired history, which one aggregation of the
    clean rows yields (see :mod:`coinstream.operators.state`): a single shuffle, no joins.
    """
    last = state.latest_repaired(state.current_state(snapshots), keep=("records", "first_ts", "last_ts"))
    return last.select(
        "device_id",
        "records",
        "first_ts",
        "last_ts",
        state.cart_state(F.col("cart_moving")).alias("state"),
        state.cart_position_text(F.col("cart_position")).alias("position"),
        "count_total",
        "value_total",
        "errors",
        *box_ops.leading_box_columns(),
        "weight_1",
    )


def device_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Whole dashboard job: ingest the pushes, then write one row per machine, replacing the last table."""
    snapshots = snapshot_ingest(spark, root)
    out = work_path(spark, "dashboard", input_tag(root))
    return write_table(dashboard_table(snapshots), out)


def status_report_table(pushes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per machine in the export: coverage and the unrepaired latest record, with a Spanish summary."""
    return status_texts(pushes, state.current_state(snapshots))


def status_texts(pushes: DataFrame, current: DataFrame) -> DataFrame:
    """The status report of every machine in the export from its current state."""
    last = state.latest_unrepaired(current, keep=("records", "first_ts", "last_ts"))
    machines = pushes.select("device_id").distinct()
    joined = machines.join(last, "device_id", "left")
    has_rows = F.col("records").isNotNull()
    cart_state = F.when(has_rows, state.cart_state(F.col("cart_moving")))
    cart_position = F.when(has_rows, state.cart_position_text(F.col("cart_position")))
    report = F.when(
        has_rows,
        F.concat_ws(
            " ",
            F.format_string("Máquina %d: %d registros", F.col("device_id"), F.col("records")),
            F.concat(
                F.lit("desde "), report_time(F.col("first_ts")), F.lit(" hasta "), report_time(F.col("last_ts")), F.lit(".")
            ),
            F.concat(F.lit("Carro "), F.when(cart_state == "moving", "en movimiento").otherwise("detenido"),
                     F.lit(", posición "), F.when(cart_position == "unknown", "desconocida").otherwise(cart_position), F.lit(".")),
            F.concat(F.lit("Monedas: total "), count_text(F.col("count_total")), F.lit(".")),
            F.concat(F.lit("Valor total "), money_text(F.col("value_total")), F.lit(".")),
            *[F.concat(box_ops.box_line(k), F.lit(".")) for k in (1, 2, 3)],
            F.concat(F.lit("Errores de clasificación: "), F.floor(F.col("errors")).cast("long").cast("string"), F.lit(".")),
        ),
    ).otherwise(F.format_string("Máquina %d: no hay datos registrados.", F.col("device_id")))
    return joined.select(
        "device_id",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "first_ts",
        "last_ts",
        cart_state.alias("state"),
        cart_position.alias("position"),
        "count_total",
        "count_1",
        "count_2",
        "count_3",
        "value_total",
        "weight_1",
        "errors",
        report.alias("report"),
    )


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-machine status summary for the assistant, from unrepaired data."""
    return status_texts(_pushes(spark, root), current(spark, root))


def snapshot_quality_table(pushes: DataFrame) -> DataFrame:
    """Validation summary of the export per machine."""
    raw = pushes.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("push_rows"), F.countDistinct("push_id").alias("pushes")
    )
    records = export.extract_records(pushes)
    typed = cleaning.typed_records(records)
    kept_keys = cleaning.drop_undated(typed).select("push_id", "position", F.lit(True).alias("_kept"))
    alt = F.lit(False)
    for wire, alternate in export.CART_FIELD_ALTERNATES.items():
        alt = alt | (~F.map_contains_key("fields", wire) & F.map_contains_key("fields", alternate))
    per_record = records.select(
        "device_id",
        "push_id",
        "position",
        cleaning.coerced_cells(F.col("fields")).alias("coerced"),
        alt.alias("alt"),
    ).join(kept_keys, ["push_id", "position"], "left")
    rec = per_record.groupBy("device_id").agg(
        F.countDistinct("push_id").alias("_pushes_with_records"),
        F.count(F.lit(1)).alias("records"),
        F.sum("coerced").cast("long").alias("coerced_cells"),
        F.count(F.when(F.col("_kept").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("alt"), 1)).alias("alt_spelling"),
    )
    joined = raw.join(rec, "device_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "device_id",
        "push_rows",
        "pushes",
        (F.col("pushes") - F.coalesce(F.col("_pushes_with_records"), zero)).alias("empty_pushes"),
        F.coalesce(F.col("records"), zero).alias("records"),
        F.coalesce(F.col("coerced_cells"), zero).alias("coerced_cells"),
        F.coalesce(F.col("undated"), zero).alias("undated"),
        F.coalesce(F.col("alt_spelling"), zero).alias("alt_spelling"),
    )


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation summary of the snapshot export per machine, written as a table."""
    out = work_path(spark, "quality", "snapshots", input_tag(root))
    return write_table(snapshot_quality_table(_pushes(spark, root)), out)

