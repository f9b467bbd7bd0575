"""Drop lines that follow a template which recurs across documents.

Lines are parsed with a tree of fixed depth: the first level is the number of tokens, the next ones
the leading tokens, with fields that hold digits masked. The lines of a leaf are generalised to a
template: positions where most of them agree keep their token, the others become a wildcard. A line
that agrees with enough of its leaf's template, beyond the leading tokens that it shares anyway, counts
for it. The others move on to a branch for the most frequent of their tokens that the template lacks, and
each branch gets a template of its own, until no branch is large enough. Lines whose template occurs in
a certain share of the documents are boilerplate and go. Copies of a text count as one document, so an
article that was copied often keeps its lines.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work

DEPTH = 3
#: A template is boilerplate if it is in this share of all different texts, and in so many at least.
MIN_SHARE = 0.0005
MIN_DOCUMENTS = 5
AGREEMENT = 0.5
ANY = "<*>"


def _has_word(line: Column) -> Column:
    return F.translate(line, " \t\n\x0b\f\r", "") != ""


def _tokens(line: str) -> Column:
    return F.split(F.trim(line), r"\s+")


def _lines(documents: DataFrame) -> DataFrame:
    """The distinct lines of each document."""
    lines = F.array_distinct(F.filter(F.split("text", "\n"), _has_word))
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(lines).alias("line"))
            .withColumn("line_hash", F.xxhash64("line")))


def _placed(documents: DataFrame) -> DataFrame:
    """The hashes of each document's distinct lines with their leaf of the tree."""
    masked = F.transform(F.slice("tokens", 1, DEPTH), lambda t: F.when(t.rlike("[0-9]"), ANY).otherwise(t))
    return (_lines(documents).select("doc_id", "text_hash", "line_hash", _tokens("line").alias("tokens"))
            .select("doc_id", "text_hash", "line_hash", F.xxhash64(F.size("tokens"), F.array_join(masked, " ")).alias("leaf")))


def _templates(lines: DataFrame) -> DataFrame:
    """The template of each leaf: the tokens that most of its lines agree on, else a wildcard."""
    tokens = lines.select("leaf", "n", F.posexplode(_tokens("line")).alias("at", "token")).groupBy("leaf", "at", "token").agg(F.sum("n").alias("n"))
    common = tokens.groupBy("leaf", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("n"))
    constant = F.when(F.col("top.n") * 2 > F.col("n"), F.col("top.token")).otherwise(F.lit(None))
    return common.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("at", constant.alias("token")))).alias("template"))


def _branches(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines under new leaves, by their most frequent token that is not in the template of the old one."""
    pairs = F.zip_with(_tokens("line"), "template.token", lambda t, c: F.struct(t.alias("token"), t.eqNullSafe(c).alias("known")))
    tokens = (lines.select("leaf", "line_hash", "n", F.posexplode(pairs).alias("at", "of")).where("not of.known")
              .select("leaf", "line_hash", "n", "at", F.col("of.token").alias("token")))
    frequent = tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("count")).where(F.col("count") >= min_documents)
    best = tokens.join(frequent, ["leaf", "at", "token"]).groupBy("leaf", "line_hash").agg(F.max(F.struct("count", "at", "token")).alias("best"))
    moved = work.stored(lines.join(best, ["leaf", "line_hash"]).select(
        F.xxhash64("leaf", "best.at", "best.token").alias("leaf"), "line_hash", "n", "line"))
    large = moved.groupBy("leaf").agg(F.sum("n").alias("size"), F.count("*").alias("kinds")).where((F.col("size") >= min_documents) & (F.col("kinds") > 1))
    return work.stored(moved.join(large.select("leaf"), "leaf"))


def _follows(agreement: float) -> Column:
    """Whether a line has enough of its template's tokens behind the leading ones, which all lines of a leaf share."""
    known = F.zip_with(_tokens("line"), "template.token", lambda token, common: token.eqNullSafe(common))
    beyond = F.slice(known, DEPTH + 1, F.greatest(F.size("template"), F.lit(1)))
    return F.size(F.filter(beyond, lambda same: same)) >= agreement * (F.size("template") - DEPTH)


def recurring_lines(documents: DataFrame, placed: DataFrame, min_documents: int, agreement: float = AGREEMENT) -> DataFrame:
    """Hashes (line_hash) of the distinct lines whose template occurs in enough different texts."""
    counted = work.stored(placed.select("leaf", "line_hash", "text_hash").distinct().groupBy("leaf", "line_hash").agg(F.count("*").alias("n")))
    recurring = counted.where(F.col("n") >= min_documents).select("line_hash")
    leaves = counted.groupBy("leaf").agg(F.sum("n").alias("size"), F.count("*").alias("kinds")).where((F.col("size") >= min_documents) & (F.col("kinds") > 1))

    # Lines travel as text and are cut into tokens where they are needed: the arrays take twice the space.
    wanted = counted.join(leaves.select("leaf"), "leaf")
    texts = _lines(documents).groupBy("line_hash").agg(F.first("line").alias("line"))
    left = work.stored(texts.join(wanted, "line_hash").select("leaf", "line_hash", "n", "line"))
    followers = None
    while not left.isEmpty():  # a branch adds a token to what its lines share, so this ends
        judged = work.stored(left.join(_templates(left), "leaf").withColumn("follows", _follows(agreement)))
        found = judged.where("follows").select("leaf", "line_hash", "n")
        followers = found if followers is None else followers.union(found)
        left = _branches(judged.where("not follows"), min_documents)
    if followers is None:
        return recurring

    # Several lines of a template can be in one text, so texts are counted, not lines.
    enough = followers.groupBy("leaf").agg(F.sum("n").alias("size")).where(F.col("size") >= min_documents).select("leaf")
    followers = work.stored(followers.join(enough, "leaf").select("leaf", "line_hash"))
    holders = placed.select("line_hash", "text_hash").join(followers, "line_hash").select("leaf", "text_hash").distinct()
    common = holders.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") >= min_documents).select("leaf")
    return recurring.union(followers.join(common, "leaf").select("line_hash")).distinct()


def drop_recurring_lines(
    documents: DataFrame, min_share: float = MIN_SHARE, min_documents: int = MIN_DOCUMENTS, agreement: float = AGREEMENT
) -> DataFrame:
    """Per document doc_id, its text without recurring lines, n_lines and n_dropped.

    Lines without a word stay as they are. A null text gives a null text and no lines; repeated rows give
    a row each. Only doc_id and text are read, so other columns may have any name.
    """
    placed = work.stored(_placed(documents))
    n_texts = placed.select("text_hash").distinct().count()
    recurring = work.stored(recurring_lines(documents, placed, max(min_documents, ceil(min_share * n_texts)), agreement))
    dropped = (
        placed.select("doc_id", "text_hash", "line_hash").join(recurring, "line_hash")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("line_hash").alias("dropped")))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~(_has_word(line) & F.array_contains("dropped", F.xxhash64(line))))
    joined = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(dropped, same, "left")
    return joined.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that follow a template common to many documents."""
    return drop_recurring_lines(work.read(spark, root, "documents"))
