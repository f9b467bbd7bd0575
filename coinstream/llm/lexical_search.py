"""Rank all documents for each of many queries by the words they share, over an index partitioned by term.

Terms are dealt to a few owners by how common they are, the rarest first. The queries travel in
bundles: a bundle carries, for one block of documents, the scores gathered so far. At every stage
it meets the postings of that stage's owner in a cogroup, adds their contributions and moves on; after
the last owner the best documents of all blocks are selected. Only documents that share a term with a
query have a score, and one that can no longer come among the block's best is left behind: as many
others are ahead of it by more than the terms still to come could add.

Scores are integers, so the order of additions does not matter. Blocks hold equally many documents, so
no task depends on how common a term is. Terms are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks, folded_words
from coinstream.llm.work import unpacked
from coinstream.tasks import ship_module

BEST = 50
OWNERS = 4
#: An owner's terms are in up to this many times more documents than those of the owner before.
RARITY_STEP = 8
BUNDLE_ITEMS = 256
BLOCK_DOCUMENTS = 4096
FILTER_BITS = 1 << 23
OWNER_SLOTS = 1 << 16
MOST = 1_000_000  # no occurrence rate contributes more to a score than this times the term's weight

NO_ID = -(1 << 63)  # stands for a null doc_id inside the job; ranks first among equal scores

#: The result for every benchmark item, worked out without an index.
BENCHMARK_RANKINGS_SQL = r"""
with words as (
  select row, doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
  from (select row_number() over () as row, doc_id, text from documents)
), lengths as (
  select row, any_value(doc_id) as doc_id, count(*) as n from words group by row
), totals as (
  select count(*) as documents, sum(n)::bigint as length from lengths
), occurrences as (
  select row, term, count(*) as tf from words group by row, term
), weights as (
  select term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::bigint as w from occurrences, totals group by term
), asked as (
  select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term
  from benchmark
), scores as (
  select item_id, row, any_value(doc_id) as doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * documents) // length))))::bigint as score
  from asked join occurrences using (term) join weights using (term) join lengths using (row), totals
  group by item_id, row having score > 0
)
select item_id, rank::int as rank, doc_id, score
from (select *, row_number() over (partition by item_id order by score desc, doc_id nulls first) as rank from scores)
where rank <= 50
"""

ship_module(__name__)

_LONGS = T.ArrayType(T.LongType())
_BUNDLE = T.StructType([
    T.StructField("bundle", T.LongType()), T.StructField("block", T.LongType()),
    *[T.StructField(name, _LONGS) for name in ("items", "terms", "weights", "found_item", "found_row", "found_doc", "found_score")],
])


def _terms(wanted: Broadcast | None):
    """Per row its key, its number of terms with repeats, and the distinct terms that the map holds with their counts."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = Hasher(), None if wanted is None else unpacked(wanted.value)
        for rows, data, offsets in chunks(batches, "text"):
            _, _, _, first, hashes = folded_words(data, offsets, hasher)
            at = np.arange(len(hashes)) if bits is None else np.flatnonzero(bits[hashes.view(np.int64) % FILTER_BITS])
            row, term = np.searchsorted(first, at, "right") - 1, hashes[at].view(np.int64)
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            new = np.flatnonzero(np.r_[True, (np.diff(row) > 0) | (np.diff(term) != 0)][: len(row)])
            lists = pa.array(np.searchsorted(row[new], np.arange(rows.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.ListArray.from_arrays(lists, pa.array(term[new])),
                 pa.ListArray.from_arrays(lists, pa.array(np.diff(np.r_[new, len(row)])))],
                names=["key", "n", "terms", "counts"])

    return terms


def _with_terms(df: DataFrame, key: str, wanted: Broadcast | None = None) -> DataFrame:
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("n", T.LongType()), T.StructField("terms", _LONGS), T.StructField("counts", _LONGS)])
    return df.select(key, "text").mapInArrow(_terms(wanted), schema).withColumnRenamed("key", key)


def _owned_by(stage: int, owners: Broadcast):
    """The postings of one owner: rows with only its terms, and no rows without any."""

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            term, sizes = terms.flatten().to_numpy(), np.diff(terms.offsets.to_numpy())
            mine = owners.value[term % OWNER_SLOTS] == stage
            ends = np.r_[0, np.cumsum(mine)][np.r_[0, np.cumsum(sizes)]]
            lists = pa.array(ends.astype(np.int32))
            columns = [batch.column("row"), batch.column("doc_id"), batch.column("n"), pa.ListArray.from_arrays(lists, pa.array(term[mine])),
                       pa.ListArray.from_arrays(lists, pa.array(counts.flatten().to_numpy()[mine]))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n", "terms", "counts"]).filter(pa.array(np.diff(ends) > 0))

    return owned


def _add(stage: int, owners: Broadcast, documents: int, length: int, best: int):
    """Add an owner's contributions to a bundle's scores for one block of documents."""

    def flat(table: pa.Table, column: str) -> np.ndarray:
        return table.column(column).combine_chunks().flatten().to_numpy()

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        items, terms, weights = (flat(bundle, c) for c in ("items", "terms", "weights"))
        had_item, had_row, had_doc, had_score = (flat(bundle, c) for c in ("found_item", "found_row", "found_doc", "found_score"))
        row, doc, n = (postings.column(c).to_numpy() for c in ("row", "doc_id", "n"))
        rows, where = np.unique(np.r_[had_row, row], return_index=True)
        ids = np.r_[had_doc, doc][where]

        term, count = flat(postings, "terms"), flat(postings, "counts")
        sizes = postings.column("terms").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        damping = 50 + 50 * n * documents // max(length, 1)
        gain = 1_000_000_000 * count // (1000 * count + 20 * np.repeat(damping, sizes))
        at = np.repeat(np.searchsorted(rows, row), sizes)
        order = np.argsort(term, kind="stable")
        term, gain, at = term[order], gain[order], at[order]
        start, end = np.searchsorted(term, terms, "left"), np.searchsorted(term, terms, "right")
        to_come = np.where(owners.value[terms % OWNER_SLOTS] > stage, weights * MOST, 0)

        found: list[tuple[np.ndarray, ...]] = []
        had = np.argsort(had_item, kind="stable")
        for item in np.unique(items):
            score = np.zeros(len(rows), np.int64)
            mine = had[slice(*np.searchsorted(had_item[had], [item, item + 1]))]
            score[np.searchsorted(rows, had_row[mine])] = had_score[mine]
            of = np.flatnonzero(items == item)
            for k in of[end[of] > start[of]]:
                score[at[start[k] : end[k]]] += weights[k] * gain[start[k] : end[k]]  # a document is in a term's postings once
            bar = np.partition(score, -best)[-best] if len(score) > best else 0
            keep = np.flatnonzero((score > 0) & (score + to_come[of].sum() >= bar))
            found.append((np.full(len(keep), item), rows[keep], ids[keep], score[keep]))
        columns = [np.concatenate(parts) for parts in zip(*found)]
        out = [bundle.column(c).combine_chunks() for c in ("bundle", "block", "items", "terms", "weights")]
        out += [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, pa.int64(), from_pandas=False)) for c in columns]
        return pa.Table.from_arrays(out, names=_BUNDLE.names)

    return add


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query, fewer if fewer share a term: item_id, rank (from 1), doc_id, score.

    ``documents`` has doc_id (long) and text, ``queries`` item_id and text; other columns may have any
    name. Terms are runs of ASCII letters (lower-cased), digits and non-ASCII characters. A term's weight
    falls with the share of documents that hold it; what an occurrence adds falls with each further one
    and with the document's length. Equal scores rank by ascending doc_id. Null and empty texts match
    nothing. Repeated documents get a rank each; queries with equal item_id are one query with the terms
    of all.
    """
    spark = documents.sparkSession
    items = _with_terms(queries, "item_id").groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    items = work.stored(items.where(F.size("terms") > 0).withColumn("item", F.monotonically_increasing_id()))
    asked = items.select("item", F.explode("terms").alias("term"))
    wanted = spark.sparkContext.broadcast(work.bit_map(asked, "term", FILTER_BITS))

    known = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "text")
    index = work.stored(_with_terms(known, "doc_id", wanted).withColumn("row", F.monotonically_increasing_id()))
    n_rows, n_filled, length = index.agg(F.count("*"), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_filled) + 2) / (2 * F.col("df") + 1)))
    weighted = work.stored(asked.join(frequency, "term").select("item", "term", "df", weight.alias("weight")))

    slots = weighted.groupBy(F.pmod("term", F.lit(OWNER_SLOTS)).alias("slot")).agg(F.max("df").alias("df")).collect()  # at most OWNER_SLOTS rows
    owners = np.zeros(OWNER_SLOTS, np.int8)
    for slot, df in slots:
        rarer = int(np.log(n_filled / df) / np.log(RARITY_STEP))
        owners[slot] = max(OWNERS - 1 - rarer, 0)
    owners = spark.sparkContext.broadcast(owners)

    n_blocks, n_bundles = max(ceil(n_rows / BLOCK_DOCUMENTS), 1), max(ceil(items.count() / BUNDLE_ITEMS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    gathered = F.collect_list(F.struct("item", "term", "weight"))
    bundles = (weighted.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_bundles)).alias("bundle")).agg(gathered.alias("of"))
               .select("bundle", every(n_blocks).alias("block"), F.col("of.item").alias("items"), F.col("of.term").alias("terms"), F.col("of.weight").alias("weights"),
                       *[F.array().cast("array<long>").alias(c) for c in ("found_item", "found_row", "found_doc", "found_score")]))
    for stage in range(OWNERS):
        postings = (index.select("row", "doc_id", "n", "terms", "counts")
                    .mapInArrow(_owned_by(stage, owners), "row long, doc_id long, n long, terms array<long>, counts array<long>")
                    .select("*", F.pmod("row", F.lit(n_blocks)).alias("block"), every(n_bundles).alias("bundle")))
        bundles = bundles.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(
            _add(stage, owners, n_filled, length, best), _BUNDLE)

    scores = bundles.select(F.inline(F.arrays_zip("found_item", "found_row", "found_doc", "found_score")))
    order = Window.partitionBy("found_item").orderBy(F.desc("found_score"), "found_doc", "found_row")
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(items.select("item", "item_id"), F.col("found_item") == F.col("item")).select(
        "item_id", "rank", F.nullif("found_doc", F.lit(NO_ID)).alias("doc_id"), F.col("found_score").alias("score"))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(work.read(spark, root, "documents"), work.read(spark, root, "benchmark"))
