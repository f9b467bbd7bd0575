"""Quality rules for documents and for the hosts that they come from.

Every text is measured and checked against two rules: it needs a minimum of words, and not too many
of them may stand in repeated passages. A host's failure rate is shrunk towards that of all hosts by
a beta prior fitted to the hosts themselves, so a host with three pages is not condemned by two of
them. Documents of hosts whose shrunk rate is above a limit go, even if they pass the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
HOST_LIMIT = 0.75
WINDOW = 3
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of three words that occur more than once in the list.

    The windows' fingerprints are sorted with their positions, which brings equal ones together.
    """
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")))
        again = _bound(F.sort_array(windows), lambda s: F.transform(
            F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])), lambda x: x["i"]))
        covered = _bound(F.sort_array(again), lambda at: F.transform(
            at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))))
        return F.when(F.size(w) < WINDOW, 0).otherwise(F.aggregate(covered, F.lit(0), lambda a, b: a + b))

    return _bound(words, lambda w: F.struct(F.size(w).alias("n"), count(w).alias("repeated")))


def measure(documents: DataFrame) -> DataFrame:
    """Per document doc_id, host and the measures of its text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.translate(line, SPACES, "") != ""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = _bound(F.filter(F.split(text, "\n"), has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), repeated_words(words).alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"), lines.cast("long").alias("n_dup_lines"))
    return measured.select(
        "doc_id", "host", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").cast("long").alias("n_repeat_words"))


def host_rates(checked: DataFrame) -> DataFrame:
    """Per host the share of documents that fail, shrunk towards the mean of all hosts.

    The prior's mean and strength come from the mean and variance of the hosts' own rates.
    """
    hosts = checked.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    rate = F.col("failed") / F.col("n")
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    strength = max(mean * (1 - mean) / max(variance or 0.0, 1e-6) - 1, 1.0)
    return hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_failure_rate"))


def apply_rules(documents: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Per document its measures, base_failed, host_failure_rate and kept.

    A null source is a host of its own, the one named by the empty text. Repeated rows count, and are
    returned, once each. Only doc_id, text and source are read.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    checked = work.stored(measure(documents).withColumn("base_failed", failed))
    return checked.join(host_rates(checked), "host").withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= host_limit))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return apply_rules(work.read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_failure_rate")
