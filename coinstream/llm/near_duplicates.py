"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets are one node from the start, so a text copied a million times is
compared once. Nodes that agree in a band of their MinHash signatures are candidates. Two steps keep
the number of compared pairs in proportion to the nodes, also in a bucket of very many similar texts:

* Similar sets share most of their shingles. A node of whose shingles more than a fifth occur in no
  other candidate is like none of them and leaves before any comparison; what the others share with
  anyone bounds how similar two of them can be.
* A bucket is not expanded into its pairs. Its members are compared with its most central node, the one
  that meets most others over all bands; members found unlike it meet the next such node, for a few
  rounds. Only nodes that are still unconnected and may be similar by the bound are paired after that.

Each pair is judged in steps: MinHash values are compared a few at a time, and the pair is dropped as
soon as the posterior probability that it reaches the threshold, given the agreements so far, is below a
tolerance. The pairs left are verified on their full shingle sets.

All similar texts are then in one class. How many each has is counted within the classes, over every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks, folded_words, mix, run_hashes
from coinstream.llm.link_counts import count_similar, lone_items
from coinstream.llm.work import unpacked
from coinstream.tasks import ship_module

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
HASHES, STEP = 128, 16
BANDS, BAND_ROWS = 25, 5
ROUNDS = 3
FILTER_BITS = 1 << 23
BLOCK = 2048

ship_module(__name__)

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each row's shingles and their row offsets; a text of fewer words is one shingle."""
    _, _, _, first, hashes = folded_words(data, offsets, hasher)
    n_words = np.diff(first)
    counts = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    rows = np.r_[0, np.cumsum(counts)]
    starts = np.arange(rows[-1]) + np.repeat(first[:-1] - rows[:-1], counts)
    out = np.zeros(len(starts), np.uint64)
    full = np.repeat(n_words >= SHINGLE_WORDS, counts)
    out[full] = run_hashes(hashes, starts[full], SHINGLE_WORDS)
    for n in range(1, SHINGLE_WORDS):
        short = np.repeat(n_words == n, counts)
        out[short] = run_hashes(hashes, starts[short], n)
    return out, rows


def _digest(shingles: np.ndarray) -> np.ndarray:
    """Two numbers that stand for a set of shingles."""
    return np.array([mix(shingles).sum(), np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a digest of its shingle set, its MinHash signature and a key for each band."""
    hasher = Hasher()
    for rows, data, offsets in chunks(batches, "text"):
        shingles, first = _shingles(data, offsets, hasher)
        filled = np.flatnonzero(np.diff(first))
        digests, sizes, signatures, bits, bands = ([None] * rows.num_rows for _ in range(5))
        if len(filled):
            least = np.empty((len(filled), HASHES), np.uint32)
            for k, factor in enumerate(_FACTORS):
                least[:, k] = np.minimum.reduceat((shingles * factor >> np.uint64(32)).astype(np.uint32), first[filled])
            keys = np.zeros((len(filled), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys + least[:, k : BANDS * BAND_ROWS : BAND_ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 40))
            for i, row in enumerate(filled):
                own = np.unique(shingles[first[row] : first[row + 1]])
                digests[row], sizes[row] = _digest(own).tobytes(), len(own)
                signatures[row] = least[i].tobytes()
                bits[row] = np.packbits((least[i] & 1).astype(bool)).view(np.int64)
                bands[row] = keys[i].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(signatures, pa.binary()), pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "node", "size", "signature", "bits", "bands"])


def least_agreement(n: int, threshold: float, tolerance: float) -> int:
    """How many of n compared values must agree for a pair to stay.

    With a uniform prior, m agreements of n make the rate of agreement Beta(m + 1, n - m + 1)
    distributed; its probability of reaching the threshold is a binomial sum.
    """
    def reaches(m: int) -> float:
        return sum(comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return next(m for m in range(n + 1) if reaches(m) >= tolerance)


def least_agreements(threshold: float, tolerance: float) -> dict[int, int]:
    """After how many compared MinHash values how many must agree; they do at the rate of the similarity."""
    return {n: least_agreement(n, threshold, tolerance) for n in range(STEP, HASHES + 1, STEP)}


def _prune(least: dict[int, int]):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            alive, agreed = np.arange(len(a)), np.zeros(len(a), np.int64)
            for n, needed in least.items():
                agreed[alive] += (a[alive, n - STEP : n] == b[alive, n - STEP : n]).sum(1)
                alive = alive[agreed[alive] >= needed]
            yield batch.select(["a", "b", "hash_a", "hash_b"]).take(pa.array(alive))

    return prune


def _sets_of(wanted: Broadcast):
    """The shingle sets of the texts whose hash is in the map."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = Hasher(), unpacked(wanted.value)
        picked = (b.filter(pa.array(bits[b.column("text_hash").to_numpy(zero_copy_only=False) % FILTER_BITS])) for b in batches)
        for rows, data, offsets in chunks(picked, "text"):
            shingles, first = _shingles(data, offsets, hasher)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("text_hash"), pa.array(sets, pa.binary())], names=["text_hash", "shingles"])

    return sets_of


def shingle_sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The set (text_hash, shingles) of each node, stored, so that the texts are read once."""
    wanted = nodes.sparkSession.sparkContext.broadcast(work.bit_map(nodes, "text_hash", FILTER_BITS))
    sets = texts.select("text_hash", "text").mapInArrow(_sets_of(wanted), "text_hash long, shingles binary")
    return work.stored(sets.join(nodes.select("text_hash"), "text_hash", "left_semi").dropDuplicates(["text_hash"]))


def with_shared_sizes(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``: how many of a node's shingles occur in any other of the nodes too."""
    lone = lone_items(sets.select(F.col("text_hash").alias("id"), F.col("shingles").alias("items")))
    lone = lone.groupBy(F.col("id").alias("text_hash")).agg(F.count("*").alias("lone"))
    return nodes.join(lone, "text_hash", "left").withColumn("shared", F.col("size") - F.coalesce("lone", F.lit(0))).drop("lone")


def may_reach(a: str, b: str, threshold: float) -> Column:
    """Whether two nodes can have that similarity, given their sizes and how much they share with anyone.

    If both were compared with the same central node, they share at most what either has in common with it
    and what either shares with anyone beyond that.
    """
    central = F.least(f"{a}.central", f"{b}.central") + F.least(*[F.col(f"{of}.shared") - F.col(f"{of}.central") for of in (a, b)])
    both = F.col(f"{a}.central").isNotNull() & F.col(f"{b}.central").isNotNull()
    common = F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"), F.when(both, central))  # nulls do not count
    return common >= threshold * (F.col(f"{a}.size") + F.col(f"{b}.size") - common)


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, similar = [], []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                union = len(np.union1d(x, y))
                common.append(len(x) + len(y) - union)
                similar.append(common[-1] >= threshold * union)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(similar, pa.bool_())],
                                             names=["a", "b", "common", "similar"])

    return verify


def _judge(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The pairs (a, b) of nodes that come near the threshold, their number of common shingles, and whether they are similar."""
    of = lambda side: nodes.select(F.col("node").alias(side), F.col("text_hash").alias(f"hash_{side}"), F.col("signature").alias(f"signature_{side}"))
    kept = work.stored(pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(
        _prune(least_agreements(threshold, tolerance)), "a binary, b binary, hash_a long, hash_b long"))
    side = lambda s: sets.select(F.col("text_hash").alias(f"hash_{s}"), F.col("shingles").alias(f"set_{s}"))
    verified = kept.join(side("a"), "hash_a").join(side("b"), "hash_b").select("a", "b", "set_a", "set_b")
    return work.stored(verified.mapInArrow(_verify(threshold), "a binary, b binary, common long, similar boolean"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node and the smallest node it is connected with.

    Every pass takes the smallest label among the neighbours and then the label of that label, which
    halves long chains; the tables stay distributed and are stored after each pass.
    """
    edges = work.stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label"))
    labels = work.stored(labels)
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = work.stored(nearer.join(ahead, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def candidate_pairs(members: DataFrame, links: DataFrame, threshold: float, tolerance: float, block: int = BLOCK) -> DataFrame:
    """The pairs (a, b) of nodes that share a bucket, that links do not connect and that may be similar.

    Single bits of MinHash values agree for the similar part of two sets and for half of the rest.
    One side of a large bucket is cut into blocks of about ``block`` nodes, each of which meets the
    other side in a task of its own.
    """
    placed = members.join(components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    blocks = mixed.where("low < high").select("bucket", F.ceil(F.col("n") / block).alias("blocks"))
    placed = work.stored(placed.join(blocks, "bucket").select("bucket", "blocks", F.struct("node", "label", "size", "shared", "central", "bits").alias("of")))
    left = placed.select("bucket", F.pmod(F.xxhash64("of.node"), "blocks").alias("block"), F.col("of").alias("a"))
    right = placed.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("of").alias("b"))
    differing = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(HASHES // 64))
    most = HASHES - least_agreement(HASHES, (1 + threshold) / 2, tolerance)
    return (left.join(right, ["bucket", "block"]).where("a.node < b.node and a.label != b.label").where(may_reach("a", "b", threshold) & (differing <= most))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def _in_shared_buckets(nodes: DataFrame) -> DataFrame:
    """A row (node, bucket, n) for each bucket of a node that holds n > 1 nodes."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def similar_pairs(candidates: DataFrame, sets: DataFrame, threshold: float, tolerance: float, rounds: int) -> DataFrame:
    """Verified pairs (a, b) of similar nodes, enough of them to connect all nodes that any similar pairs connect."""
    nodes = work.stored(with_shared_sizes(candidates, sets).where(F.col("shared") >= threshold * F.col("size")))
    members = work.stored(_in_shared_buckets(nodes))
    central = members.groupBy("node").agg(F.sum("n").alias("met"))
    unknown = F.lit(None).cast("long").alias("central")
    sized = nodes.select("node", "size", "shared", unknown).join(central, "node")
    members = members.select("bucket", "node").join(sized, "node").select("bucket", F.struct("met", "node", "size", "shared", "central").alias("of"))
    links = compared = None
    for _ in range(rounds):
        leaders = members.groupBy("bucket").agg(F.max("of").alias("leader"))
        led = members.join(leaders, "bucket").withColumns({"a": F.least("of.node", "leader.node"), "b": F.greatest("of.node", "leader.node")})
        pairs = led.where("a != b").where(may_reach("of", "leader", threshold)).select("a", "b").distinct()
        if links is not None:
            pairs = pairs.join(links, ["a", "b"], "left_anti")
        judged = _judge(pairs, nodes, sets, threshold, tolerance)
        found = judged.where("similar").select("a", "b")
        links = found if links is None else links.union(found)
        if compared is None:  # all members of the buckets, with what they have in common with the first leader
            compared = work.stored(led.join(judged, ["a", "b"], "left").select(
                "bucket", F.col("of.node").alias("node"), F.col("of.size").alias("size"), F.col("of.shared").alias("shared"),
                F.when(F.col("a") == F.col("b"), F.col("of.shared")).otherwise(F.col("common")).alias("central")))
        members = work.stored(led.where("a != b").join(links, ["a", "b"], "left_anti").select("bucket", "of"))
        if members.isEmpty():
            break
    pairs = candidate_pairs(compared.join(nodes.select("node", "bits"), "node"), links, threshold, tolerance)
    return links.union(_judge(pairs, nodes, sets, threshold, tolerance).where("similar").select("a", "b"))


def links_of_nodes(labels: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Per linked node, the number n_links of all nodes similar to it; they are in its component."""
    sized = labels.join(labels.groupBy("label").agg(F.count("*").alias("n")), "label")
    larger = work.stored(sized.where("n > 2").join(nodes.select("node", "text_hash"), "node").select("label", "node", "text_hash"))
    counted = count_similar(larger.join(sets, "text_hash").select(F.col("label").alias("group"), F.col("text_hash").alias("id"), F.col("shingles").alias("items")), threshold)
    pairs = sized.where("n = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    return larger.join(counted, F.col("text_hash") == F.col("id")).select("node", "n_links").union(pairs)


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, rounds: int = ROUNDS,
                    count_links: bool = True) -> DataFrame:
    """Per document: doc_id, text_hash, class_id, text_id, n_links, keep.

    ``class_id`` is the smallest doc_id among the documents that are connected by similar pairs and
    ``text_id`` the smallest one among those with the same set of shingles. ``n_links`` is the number of all
    other sets that are similar to the document's (null unless ``count_links``). Texts without words (null and
    empty ones too) are like no other: each is a class of its own. Repeated rows give a row each. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = work.stored(texts.mapInArrow(
        _sign, "doc_id long, text_hash long, node binary, size long, signature binary, bits array<long>, bands array<long>"
    ).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct("text_hash", "size", "signature", "bits", "bands")).alias("first")
    nodes = work.stored(signed.where("node is not null").groupBy("node").agg(first, F.min("doc_id").alias("text_id")).select("node", "first.*", "text_id"))

    candidates = work.stored(nodes.drop("text_id").join(_in_shared_buckets(nodes).select("node").distinct(), "node"))
    sets = shingle_sets(candidates, texts)
    links = work.stored(similar_pairs(candidates, sets, threshold, tolerance, rounds))
    labels = components(links)
    none = F.lit(None).cast("long").alias("n_links")
    counts = links_of_nodes(labels, candidates, sets, threshold) if count_links else labels.select("node", none)
    grouped = nodes.select("node", "text_id").join(labels, "node", "left").withColumn("class", F.coalesce("label", "node"))
    classes = grouped.groupBy("class").agg(F.min("text_id").alias("class_id"))
    grouped = grouped.join(classes, "class").join(counts, "node", "left").select("node", "class", "class_id", "text_id", "n_links")
    placed = work.stored(signed.select("row", "doc_id", "text_hash", "node").join(grouped, "node", "left"))
    firsts = placed.where("node is not null and doc_id <=> class_id").groupBy("class").agg(F.min("row").alias("first")).select("first")
    return placed.join(firsts, F.col("row") == F.col("first"), "left").select(
        "doc_id", "text_hash", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("text_id")).alias("text_id"),
        F.coalesce("n_links", F.lit(0 if count_links else None).cast("long")).alias("n_links"),
        (F.col("node").isNull() | F.col("first").isNotNull()).alias("keep"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-identical documents that every document belongs to, and how many different texts are similar to it."""
    return near_duplicates(work.read(spark, root, "documents")).drop("text_hash")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, with all of its columns, whatever their names.

    Rows equal in doc_id and text count as one; which of them stays does not depend on their order.
    """
    kept = near_duplicates(documents, count_links=False).where("keep").select("doc_id", "text_hash")
    whole = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*documents.columns).alias("document"))
    same = whole["doc_id"].eqNullSafe(kept["doc_id"]) & (whole["text_hash"] == kept["text_hash"])
    staying = whole.join(kept, same, "left_semi")
    repeats = Window.partitionBy("text_hash", "doc_id").orderBy(F.xxhash64("document"))
    return staying.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("document.*")
