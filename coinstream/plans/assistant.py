"""Assistant jobs over chat messages, each a function of (spark, root) over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.functions.text import SPEECH_REMOVALS, SPEECH_REPLACEMENTS
from coinstream.operators import chat
from coinstream.plans.dashboard import clean, status_report
from coinstream.session import input_tag, work_path
from coinstream.sources.sinks import write_table
from coinstream.sources.tables import read_table


def normalize_messages(spark: SparkSession, root: str) -> DataFrame:
    """Chat messages with text cleaned for speech synthesis."""
    return chat.normalize_messages(read_table(spark, root, "chat_messages"))


def question_context(spark: SparkSession, root: str) -> DataFrame:
    """The prompt table: every user question with its machine's status report, written as a table."""
    prompts = chat.question_context(read_table(spark, root, "chat_messages"), status_report(spark, root))
    return write_table(prompts, work_path(spark, "prompts", input_tag(root)))


def answer_money_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every money amount the assistant told users, checked against the machine's own records."""
    return chat.money_audit(read_table(spark, root, "chat_messages"), clean(spark, root))


def _spoken_text_sql() -> str:
    """The replacements of speech_text as nested SQL calls."""
    text = "text"
    for symbol, word in [*SPEECH_REPLACEMENTS, *[(symbol, "") for symbol in SPEECH_REMOVALS]]:
        text = f"replace({text}, '{symbol}', '{word}')"
    return text


# Reference SQL of normalize_messages for DuckDB over the raw chat_messages table, on one copy of each message.
SPOKEN_MESSAGES_SQL = f"SELECT DISTINCT conv_id, turn, device_id, role, {_spoken_text_sql()} AS text FROM chat_messages"
