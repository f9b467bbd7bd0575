"""Find benchmark passages in documents: a prefix-filtered set join over word windows.

A window is ten consecutive words of a benchmark item (a shorter item is one window). A document
that contains a window contains all of its words, so it is enough to look for the window's rarest
word, its prefix in an order by rarity:

1. count words over all documents into a table of fixed size, which gives the order;
2. pick each window's rarest word and mark it, and the window itself, in two fixed-size bit maps;
3. scan the documents: only around words marked as prefixes, and only where a whole window fits
   into the document, look up the window; what remains is joined with the benchmark on its text.

The bit maps only skip work: false hits fall out in the exact join. Their size does not depend on
the benchmark or the documents, so they can be broadcast at any scale.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks, folded_words, run_hashes
from coinstream.llm.work import unpacked
from coinstream.tasks import ship_module

WINDOW_WORDS = 10
RARITY_SLOTS = 1 << 16
FILTER_BITS = 1 << 23
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ship_module(__name__)

def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The distinct windows of all items: their text, number of words and the items they occur in."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select("item_id", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
        .groupBy(F.array_join("words", " ").alias("window"), F.size("words").alias("length"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, hasher = np.zeros(RARITY_SLOTS, np.int64), Hasher()
    for _, data, offsets in chunks(batches, "text"):
        hashes = folded_words(data, offsets, hasher)[-1]
        counts += np.bincount((hashes % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _marks(rarity: Broadcast):
    """For each window, the bits of its rarest word (map 0) and of the whole window (map 1)."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for _, data, offsets in chunks(batches, "window"):
            _, _, _, first, hashes = folded_words(data, offsets, hasher)
            seen = rarity.value[(hashes % np.uint64(RARITY_SLOTS)).astype(np.int64)]
            rare = np.array([hashes[a + np.argmin(seen[a:b])] for a, b in zip(first[:-1], first[1:])], np.uint64)
            whole = np.array([run_hashes(hashes, np.array([a]), b - a)[0] for a, b in zip(first[:-1], first[1:])], np.uint64)
            bits = (np.r_[rare, whole] % np.uint64(FILTER_BITS)).astype(np.int64)
            kinds = np.repeat([0, 1], len(rare))
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(bits)], names=["kind", "bit"])

    return mark


def _scan(filters: Broadcast, lengths: list[int]):
    """Per document its number of words and the windows that pass both filters."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, whole = map(unpacked, filters.value)
        hasher = Hasher()
        for rows, data, offsets in chunks(batches, "text"):
            folded, starts, ends, first, hashes = folded_words(data, offsets, hasher)
            at = np.flatnonzero(prefixes[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)])
            row = np.searchsorted(first, at, "right") - 1
            found = []
            for length in lengths:
                begins = np.unique(np.concatenate([
                    (at - k)[(at - k >= first[row]) & (at - k + length <= first[row + 1])] for k in range(length)
                ]))
                passed = whole[(run_hashes(hashes, begins, length) % np.uint64(FILTER_BITS)).astype(np.int64)]
                found += [(b, length) for b in begins[passed]]
            hits: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            for begin, length in found:
                i = int(np.searchsorted(first, begin, "right")) - 1
                text = b" ".join(folded[starts[k] : ends[k]].tobytes() for k in range(begin, begin + length))
                hits[i].append({"window": text.decode(), "start": int(begin - first[i]), "length": length})
            kind = pa.list_(pa.struct([("window", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
            columns = [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(first)), pa.array(hits, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_words", "hits"])

    return scan


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, n_hit, items (sorted ids of items found), contaminated.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. ``n_hit`` counts
    the words inside any occurrence of a window. A null or empty text has no words, as has a null or
    empty item; repeated rows give a row each. Only ``doc_id`` and ``text`` of the documents and
    ``item_id`` and ``text`` of the benchmark are read, so other columns may have any name.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = work.stored(benchmark_windows(benchmark, size))
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())

    rarity = np.zeros(RARITY_SLOTS, np.int64)
    counted = texts.select("text").mapInArrow(_count_words, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    for r in counted.collect():  # at most RARITY_SLOTS rows
        rarity[r.slot] = r.n
    marks = work.stored(
        windows.select("window").mapInArrow(_marks(spark.sparkContext.broadcast(rarity)), "kind long, bit long"))
    filters = [work.bit_map(marks.where(F.col("kind") == kind), "bit", FILTER_BITS) for kind in (0, 1)]
    shared = spark.sparkContext.broadcast(filters)
    scanned = work.stored(
        texts.mapInArrow(
            _scan(shared, lengths),
            "doc_id long, text_hash long, n_words long, hits array<struct<window string, start long, length long>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    hits = (
        scanned.select("row", F.inline("hits")).join(windows, ["window", "length"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def cover(done, span):
        end = F.greatest(done["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], span["start"])).alias("n"))

    return (
        scanned.drop("hits").join(hits, "row", "left")
        .select("doc_id", "text_hash", "n_words",
                F.coalesce(F.aggregate("spans", zero, cover)["n"], F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, with a digest of the items found."""
    found = find_contamination(work.read(spark, root, "documents"), work.read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all of their columns."""
    found = work.stored(find_contamination(documents, benchmark).where("contaminated").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    same = F.col("_id").eqNullSafe(documents["doc_id"]) & (F.col("_hash") == F.xxhash64(documents["text"]))
    return documents.join(found, same, "left_anti")
