"""Audits that compare sources: lost pushes, scale factors, outages of whole sites, and changing record fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_micros
from coinstream.operators.scan import Running, number_rows, segmented_running
from coinstream.plans import dashboard, firmware
from coinstream.session import input_tag, scratch_table, work_path
from coinstream.sources.sinks import write_table
from coinstream.sources.snapshot_export import STRICT_JSON, WIRE_FIELDS, extract_records, unique_pushes
from coinstream.sources.tables import read_table

# ---- snapshots that were due against records that arrived -------------------------------------

MATCH_SECONDS = 60  # a replay and the machine's own clock differ by less
MATCH_COINS = 2  # lost samples cost a coin or two; a boot's snapshots are at least 5 coins apart
COUNTS = ["count_total", "count_1", "count_2", "count_3"]


def matched_pushes(due: DataFrame, arrived: DataFrame) -> DataFrame:
    """Pairs of a due snapshot (boot_id, tick) and an arrived record (push_id, position), and whether all counts agree.

    Both sides are cut into stretches of the allowed time difference. A record looks for snapshots in its own
    stretch and the two beside it, so the join has equal keys and no machine is compared as a whole.
    """
    seconds = lambda column: F.floor(utc_micros(F.col(column)) / (MATCH_SECONDS * 1_000_000))
    sent = due.select("device_id", "boot_id", "tick", F.struct("ts", *COUNTS).alias("a"), seconds("ts").alias("stretch"))
    got = arrived.select("device_id", "push_id", "position", F.struct("ts", *COUNTS).alias("b"),
                         F.explode(F.array(*[seconds("ts") + k for k in (-1, 0, 1)])).alias("stretch"))
    near = F.abs(utc_micros(F.col("a.ts")) - utc_micros(F.col("b.ts"))) <= MATCH_SECONDS * 1_000_000
    exact = lambda side, column: F.col(f"{side}.{column}").cast("decimal(20,0)")
    boxes = lambda side: exact(side, "count_1") + exact(side, "count_2") + exact(side, "count_3")
    alike = (F.abs(exact("a", "count_total") - exact("b", "count_total")) <= MATCH_COINS) | (F.abs(boxes("a") - boxes("b")) <= MATCH_COINS)
    same = F.lit(True)
    for column in COUNTS:
        same = same & (F.col(f"a.{column}") == F.col(f"b.{column}"))
    return sent.join(got, ["device_id", "stretch"]).where(near & alike).select("boot_id", "tick", "push_id", "position", same.alias("same"))


def push_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whole audit job: which snapshots a machine must have sent arrived, once, repeatedly, altered or not at all.

    Lost snapshots are written in the machines' wire format, ready to be pushed again, and so are the
    records that no snapshot explains.
    """
    out = work_path(spark, "push_reconciliation", input_tag(root))
    due = scratch_table(firmware.assemble_snapshots(spark, root))
    arrived = scratch_table(dashboard.clean(spark, root).where("ts is not null"))
    pairs = scratch_table(matched_pushes(due, arrived))
    found = pairs.groupBy("boot_id", "tick").agg(F.count(F.lit(1)).alias("copies"), F.bool_or("same").alias("same"))
    copies = F.when(F.col("ts").isNotNull(), F.coalesce("copies", F.lit(0)))
    status = F.when(copies == 0, "lost").when(~F.col("same"), "differs").when(copies > 1, "repeated").when(copies == 1, "received")
    judged = due.join(found, ["boot_id", "tick"], "left").withColumn("status", status).withColumn("copies", copies)
    result = write_table(judged.select("device_id", "boot_id", "tick", "ts", "count_total", "copies", "status"), f"{out}/snapshots")
    lost = due.join(result.where("status = 'lost'").select("boot_id", "tick"), ["boot_id", "tick"], "left_semi")
    write_table(firmware.snapshot_bodies(lost), f"{out}/lost")
    write_table(arrived.join(pairs, ["push_id", "position"], "left_anti"), f"{out}/unexplained")
    return result


# ---- load-cell units per gram -----------------------------------------------------------------

COIN_GRAMS = 5.1  # a 50-peso coin, the kind that box 1 takes
ASSUMED_UNITS = 992.0
BLOCK_TICKS = 20
SEGMENT_TICKS = 1 << 16


def scale_ratios(blocks: DataFrame, falls: DataFrame) -> DataFrame:
    """Load-cell units for each coin that fell into box 1 between two successive blocks of a boot.

    ``falls`` are the ticks at which a coin fell, with the box's count after it. Each block takes
    the count of the last one at or before its own tick.
    """
    coins = falls.select("boot_id", "tick", F.lit(0).alias("kind"), F.col("count_1").alias("coins"))
    weighed = blocks.select("boot_id", (F.col("block") * BLOCK_TICKS).alias("tick"), F.lit(1).alias("kind"), F.struct("device_id", "block", "mean").alias("of"))
    segment = F.floor(F.col("tick") / SEGMENT_TICKS).cast("long")
    counted = segmented_running(coins.unionByName(weighed, allowMissingColumns=True), ["boot_id"], segment, ["tick", "kind"], [Running("held", "coins", "last")])
    held = counted.where("kind = 1").select("boot_id", "tick", F.struct("of.*", F.coalesce("held", F.lit(0)).alias("coins")).alias("of"))
    paired = segmented_running(held, ["boot_id"], segment, ["tick"], [Running("before", "of", "last", inclusive=False)])
    rise = F.col("of.coins") - F.col("before.coins")
    return paired.where((F.col("of.block") == F.col("before.block") + 1) & (rise > 0)).select(
        F.col("of.device_id").alias("device_id"), "boot_id", F.col("of.block").alias("block"),
        ((F.col("of.mean") - F.col("before.mean")) / rise).alias("ratio")).where("ratio is not null")


def scale_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whole calibration job: each machine's real units per gram, from the coins that fell into box 1, written as a table."""
    scanned = firmware.scan(spark, root)
    falls = scanned.where("prev_1 = 1 and ir_1 = 0").select("boot_id", "tick", "count_1")
    ratios = scratch_table(scale_ratios(firmware.block_average(spark, root), falls))
    # The median is the mean of the one or two middle ratios, found by number so that no machine's ratios meet in one task.
    pairs = ratios.groupBy("device_id").agg(F.count(F.lit(1)).alias("pairs"))
    numbered = number_rows(ratios, ["device_id"], ["ratio", "boot_id", "block"], "number").join(pairs, "device_id")
    middle = numbered.where("number between (pairs + 1) div 2 and pairs div 2 + 1")
    units = middle.groupBy("device_id", "pairs").agg((F.avg("ratio") / COIN_GRAMS).alias("units_per_gram"))
    return write_table(units.select("device_id", "pairs", "units_per_gram", (F.col("units_per_gram") / ASSUMED_UNITS - 1).alias("weight_error")),
                       work_path(spark, "scale_calibration", input_tag(root)))


# ---- times when most machines of a place are silent --------------------------------------------

SILENT_HOURS = 2


def latest_arrival(pushes: DataFrame) -> Column:
    """The time at which the latest push was received, as a constant."""
    return F.timestamp_micros(F.lit(pushes.agg(F.unix_micros(F.max("received_at"))).first()[0]).cast("long"))


def silent_times(pushes: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Per machine the times (start, end) longer than ``hours`` between two pushes, or from its last push to the latest of all."""
    arrivals = pushes.select("device_id", "received_at").distinct()
    hour = F.floor(F.unix_micros("received_at") / 3_600_000_000).cast("long")
    between = segmented_running(arrivals, ["device_id"], hour, ["received_at"], [Running("start", "received_at", "last", inclusive=False)])
    since = arrivals.groupBy("device_id").agg(F.max("received_at").alias("start")).withColumn("end", latest_arrival(pushes))
    found = between.select("device_id", "start", F.col("received_at").alias("end")).unionByName(since)
    return found.where(F.unix_micros("end") - F.unix_micros("start") > hours * 3_600_000_000)


def outages(silent: DataFrame, machines: DataFrame) -> DataFrame:
    """Stretches of time in which more than half of a place's machines, and two at least, are silent at every moment.

    ``machines`` has device_id, city and site. Starts and ends of silent times are swept in order. A
    machine is not silent at the moment of a push, so two silent times that meet there do not join
    unless enough others are silent at that moment.
    """
    place = lambda level, city, site: F.struct(F.lit(level).alias("level"), city.alias("city"), site.alias("site"))
    city, site, none = F.col("city"), F.col("site"), F.lit("")
    levels = F.array(F.when(site != "unknown", place("site", city, site)), F.when(city != "unknown", place("city", city, none)), place("all", none, none))
    grouped = machines.select("device_id", F.explode(F.array_compact(levels)).alias("place"))
    sizes = grouped.groupBy("place").agg(F.count(F.lit(1)).alias("machines"))
    change = lambda at, began: F.struct(F.col(at).alias("at"), F.lit(began).alias("began"), F.lit(1 - began).alias("ended"))
    changes = (silent.select("device_id", F.inline(F.array(change("start", 1), change("end", 0)))).join(grouped, "device_id")
               .groupBy("place", "at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")).join(sizes, "place"))
    day = F.floor(F.unix_micros("at") / 86_400_000_000).cast("long")
    swept = segmented_running(changes.withColumn("change", F.col("began") - F.col("ended")), ["place"], day, ["at"], [Running("after", "change", "sum")])
    out = lambda n: (2 * n > F.col("machines")) & (n >= 2)
    through = out(F.col("after") - F.col("began"))  # those silent before, at and after the moment
    marked = swept.drop("_segment").withColumns({
        "starts": (out(F.col("after")) & ~through).cast("int"), "ends": (out(F.col("after") - F.col("change")) & ~through).cast("int")})
    numbered = segmented_running(marked, ["place"], day, ["at"], [Running("number", "starts", "sum")])
    parts = F.array(
        F.struct(F.col("number").alias("number"), F.when(F.col("starts") == 1, F.col("at")).alias("start_ts"), F.lit(None).cast("timestamp").alias("end_ts"),
                 F.when(out(F.col("after")), F.col("after")).alias("silent")),
        F.struct((F.col("number") - F.col("starts")).alias("number"), F.lit(None).cast("timestamp").alias("start_ts"),
                 F.when(F.col("ends") == 1, F.col("at")).alias("end_ts"), F.lit(None).cast("long").alias("silent")))
    found = numbered.select("place", "machines", F.inline(parts)).groupBy("place", "machines", "number").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.max("silent").alias("most_silent"))
    return found.where("start_ts is not null").select(
        "place.level", F.nullif("place.city", F.lit("")).alias("city"), F.nullif("place.site", F.lit("")).alias("site"),
        "start_ts", "end_ts", "machines", "most_silent")


def site_outages(spark: SparkSession, root: str) -> DataFrame:
    """When most machines of a site, a city or the whole fleet fell silent together."""
    pushes = read_table(spark, root, "snapshot_pushes").select("device_id", "received_at")
    machines = dashboard.with_place(pushes.select("device_id").distinct(), read_table(spark, root, "devices"))
    return outages(silent_times(pushes), machines).withColumn("ongoing", F.col("end_ts") == latest_arrival(pushes))


# ---- fields that records carry -----------------------------------------------------------------


def json_kind(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every field that records carry, by JSON type, with its period and the expected name that it resembles."""
    records = extract_records(unique_pushes(read_table(spark, root, "snapshot_pushes")), unique=True)
    # As the one element of an array, the record is parsed once and not again for each use of its values.
    parsed = records.select("device_id", "push_id", "position", "received_at", F.explode(F.array(F.from_json("record", "map<string,variant>", STRICT_JSON))).alias("values"))
    # A field can stand in a record twice; the record counts once. Only such records are told apart, so a task holds few groups.
    names = F.map_keys("values")
    repeating = F.when(F.size(names) > F.size(F.array_distinct(names)), F.struct("push_id", "position"))
    fields = parsed.select("device_id", "received_at", repeating.alias("repeating"), F.explode("values").alias("field", "value"))
    per_device = fields.groupBy("field", json_kind(F.col("value")).alias("kind"), "device_id", "repeating").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    catalog = per_device.groupBy("field", "kind").agg(
        F.sum(F.when(F.col("repeating").isNull(), F.col("n")).otherwise(1)).alias("records"), F.countDistinct("device_id").alias("devices"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    expected = F.col("field").isin(WIRE_FIELDS)
    plain = F.lower(F.regexp_replace("field", r"(?U)^\s+|\s+$", ""))
    return catalog.select("*", expected.alias("expected"), F.when(~expected & plain.isin(WIRE_FIELDS), plain).alias("resembles"))
