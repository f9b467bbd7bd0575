"""Per-box views of each machine's latest state: breakdown, denominations, shares and leaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinstream.functions.text import count_text, money_text, two_decimals_text
from coinstream.operators.cleaning import DENOMINATIONS, FACE_VALUES
from coinstream.operators.repair import history_segment
from coinstream.operators.scan import Running, segmented_running


def box_breakdown(latest: DataFrame) -> DataFrame:
    """Three rows per device, one per box, with its coins and their money value."""
    boxes = F.array(
        *[
            F.struct(
                F.lit(box).alias("box"),
                F.col(f"count_{box}").alias("coins"),
                F.try_multiply(F.col(f"count_{box}"), F.lit(FACE_VALUES[box]).cast("long")).alias("value"),
            )
            for box in (1, 2, 3)
        ]
    )
    return latest.select("device_id", F.inline(boxes))


def denominations(spark: SparkSession) -> DataFrame:
    """The fixed denomination dimension: box, face value in pesos and name."""
    schema = T.StructType([
        T.StructField("box", T.IntegerType()),
        T.StructField("face_value", T.LongType()),
        T.StructField("name", T.StringType()),
    ])
    return spark.createDataFrame(DENOMINATIONS, schema)


def with_denomination(boxes: DataFrame) -> DataFrame:
    """Attach face value, name and the label 'Caja <box> (<name>)' to each box row.

    The dimension has three rows, so it is broadcast; a box outside 1 to 3 gets nulls.
    """
    dim = F.broadcast(denominations(boxes.sparkSession))
    joined = boxes.join(dim, "box", "left")
    label = F.when(
        F.col("name").isNotNull(),
        F.concat(F.lit("Caja "), F.col("box").cast("string"), F.lit(" ("), F.col("name"), F.lit(")")),
    )
    return joined.select("device_id", "box", "coins", "value", "face_value", "name", label.alias("label"))


def box_shares(boxes: DataFrame) -> DataFrame:
    """Each box's share of a device's coins and money, and the device's total money (null beyond a bigint)."""
    per_device = Window.partitionBy("device_id")
    coin_total = F.sum(F.col("coins").cast("decimal(20,0)")).over(per_device)
    value_total = F.sum(F.col("value").cast("decimal(20,0)")).over(per_device)
    return boxes.select(
        "device_id",
        "box",
        F.try_divide(F.col("coins").cast("double"), F.nullif(coin_total, F.lit(0)).cast("double")).alias("coin_share"),
        F.try_divide(F.col("value").cast("double"), F.nullif(value_total, F.lit(0)).cast("double")).alias("value_share"),
        value_total.try_cast("long").alias("total_value"),
    )


def leading_box(boxes: DataFrame) -> DataFrame:
    """The box with most coins and the box with most money per device; ties go to the lowest box."""
    agg = boxes.groupBy("device_id").agg(
        F.max_by("box", F.struct(F.col("coins"), -F.col("box"))).alias("coin_box"),
        F.max("coins").alias("max_coins"),
        F.max_by("box", F.struct(F.col("value"), -F.col("box"))).alias("value_box"),
        F.max("value").alias("max_value"),
    )
    return agg.select(
        "device_id",
        F.col("coin_box").cast("int").alias("coin_box"),
        "max_coins",
        F.col("value_box").cast("int").alias("value_box"),
        "max_value",
    )


def leading_box_columns() -> list[Column]:
    """coin_box and value_box of one row holding count_1..3, by the rule of :func:`leading_box`.

    A row-wise form for tables that already hold one row per device, so no regrouping is needed.
    """

    def lead(measure) -> Column:
        best = F.greatest(*[F.struct(measure(box).alias("m"), F.lit(-box).alias("neg_box")) for box in (1, 2, 3)])
        return (-best["neg_box"]).cast("int")

    coins = lead(lambda box: F.col(f"count_{box}"))
    value = lead(lambda box: F.try_multiply(F.col(f"count_{box}"), F.lit(FACE_VALUES[box]).cast("long")))
    return [coins.alias("coin_box"), value.alias("value_box")]


def lifetime_collections(snapshots: DataFrame) -> DataFrame:
    """Coins and money each box took in, counted on across restarts, per device and box.

    A count below the one before means that the machine started again from zero. Counts of zero or
    less are failed readings. ``hidden`` is what the greatest count misses; figures beyond a bigint
    are null.
    """
    boxes = F.array(*[F.struct(F.lit(k).alias("box"), F.when(F.col(f"count_{k}") > 0, F.col(f"count_{k}")).alias("count")) for k in (1, 2, 3)])
    counts = snapshots.select("device_id", "ts", F.when(F.col("ts").isNull(), F.col("seq")).alias("seq"), F.inline(boxes))
    scanned = segmented_running(
        counts, ["device_id", "box"], history_segment(), ["ts", "seq", "count"], [Running("before", "count", "last", inclusive=False)])
    restarted = F.col("count") < F.col("before")
    gained = F.when(F.col("before").isNull() | restarted, F.col("count")).otherwise(F.col("count") - F.col("before"))
    totals = scanned.groupBy("device_id", "box").agg(
        F.coalesce(F.sum(gained.cast("decimal(20,0)")), F.lit(0)).alias("coins"),
        F.count(F.when(restarted, 1)).alias("restarts"), F.coalesce(F.max("count"), F.lit(0)).alias("greatest"))
    face = F.element_at(F.array(*[F.lit(FACE_VALUES[k]) for k in (1, 2, 3)]), F.col("box"))
    return totals.select(
        "device_id", "box", F.col("coins").try_cast("long").alias("coins"), (F.col("coins") * face).try_cast("long").alias("value"),
        "restarts", (F.col("coins") - F.col("greatest")).try_cast("long").alias("hidden"))


def box_line(box: int) -> Column:
    """One line of Spanish text with a box's coins, money and weight."""
    name = next(name for k, _, name in DENOMINATIONS if k == box)
    known = lambda text: F.coalesce(text, F.lit("N/A"))
    return F.concat(
        F.lit(f"Caja {box} ({name}): "), known(count_text(F.col(f"count_{box}"))), F.lit(" monedas, "),
        known(money_text(F.col(f"value_{box}"))), F.lit(", "), known(two_decimals_text(F.col(f"weight_{box}"))), F.lit(" g"))


def box_status_lines(latest: DataFrame) -> DataFrame:
    """Three rows per device: coins, money and weight of each box, and the same as a line of text."""
    return latest.select("device_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("box"), F.col(f"count_{k}").alias("coins"), F.col(f"value_{k}").alias("value"),
                 F.col(f"weight_{k}").alias("weight"), box_line(k).alias("line"))
        for k in (1, 2, 3)])))
