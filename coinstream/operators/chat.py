"""Chat messages about machines: speech-friendly text and the assistant's prompt context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.functions.text import speech_text, strip_unicode_space
from coinstream.operators.cleaning import DENOMINATIONS, FACE_VALUES

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normalize_messages(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn) with the five symbols spoken as words and eight removed."""
    unique = messages.dropDuplicates(["conv_id", "turn"])
    return unique.select("conv_id", "turn", "device_id", "role", speech_text(F.col("text")).alias("text"))


def denomination_text() -> str:
    return "; ".join(f"caja {box}: monedas de {value} pesos" for box, value, _ in DENOMINATIONS)


def question_context(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Every user question paired with its machine's status report and the coin denominations."""
    normalized = normalize_messages(messages)
    role = F.lower(F.regexp_replace(F.col("role"), _OUTER_SPACE, ""))
    questions = normalized.where((role == "user") & F.col("text").isNotNull()).select(
        "conv_id", "turn", "device_id", F.regexp_replace(F.col("text"), _OUTER_SPACE, "").alias("question")
    )
    joined = questions.join(reports.select("device_id", "records", "value_total", "report"), "device_id", "left")
    report = F.coalesce(F.col("report"), F.format_string("Máquina %d: no hay datos registrados.", F.col("device_id")))
    prompt = F.concat(
        F.lit("Eres el asistente de un monedero inteligente que clasifica monedas en tres cajas ("),
        F.lit(denomination_text()),
        F.lit(").\nEstado actual de la máquina:\n"),
        report,
        F.lit("\nPregunta del usuario: "),
        F.col("question"),
    )
    return joined.select(
        "conv_id",
        "turn",
        "device_id",
        "question",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "value_total",
        prompt.alias("prompt"),
    )


def money_audit(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per assistant message with money amounts: how many its machine's records support, and the others.

    An amount is supported when it is a coin's face value or any value that the machine ever had.
    """
    role = F.lower(strip_unicode_space(F.col("role")))
    written = F.regexp_extract_all("text", F.lit(r"\$(-?[0-9][0-9,]*) COP"), F.lit(1))
    amounts = F.array_distinct(F.transform(written, lambda a: F.replace(a, F.lit(",")).try_cast("long")))
    told = (messages.dropDuplicates(["conv_id", "turn"]).where(role == "assistant")
            .select("conv_id", "turn", "device_id", F.explode(amounts).alias("amount")).where("amount is not null"))
    values = F.array("value_1", "value_2", "value_3", "value_total")
    recorded = snapshots.select("device_id", F.explode(values).alias("amount")).distinct().withColumn("recorded", F.lit(True))
    supported = F.col("recorded").isNotNull() | F.col("amount").isin(*FACE_VALUES.values())
    judged = told.join(recorded, ["device_id", "amount"], "left").withColumn("supported", supported)
    return judged.groupBy("conv_id", "turn", "device_id").agg(
        F.count(F.lit(1)).cast("int").alias("amounts"), F.count(F.when(F.col("supported"), 1)).cast("int").alias("supported"),
        F.sort_array(F.collect_list(F.when(~F.col("supported"), F.col("amount")))).alias("unsupported"))
