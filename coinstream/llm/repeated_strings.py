"""Remove every byte that lies in a 200-byte string which occurs more than once in the corpus.

This is exact substring deduplication with a suffix array that holds only suffixes that can matter:

1. Scan. Each 200-byte string has an anchor, the place of the least hashed 40-byte token inside it.
   Equal strings have equal anchors, wherever they are, so it is enough to compare strings at equal
   tokens. Neighbouring strings with the same anchor form a run, which is described by its token, a
   digest of its bytes and its place: one short record for about sixty strings.
2. Settle whole runs. Runs with a token of their own repeat nowhere. Equal runs repeat as a whole;
   they are counted, not gathered, however many copies there are.
3. Sort the rest. Different runs with the same token are where repeats begin or end. One example of
   each goes, by sampled splitters, to the range of its leading token. There, the suffixes that begin
   in the run are sorted by multikey quicksort, token by token; only ties are looked at further, and
   suffixes still tied after 200 bytes are repeats. All suffixes that can tie have the same leading
   token, so no comparison is left to do across ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks, mix, utf8
from coinstream.tasks import ship_module

LENGTH = 200
TOKEN = 40
FILTER_BITS = 1 << 26
SORTED_BYTES = 1 << 22

ship_module(__name__)


def _runs(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Start, number of strings, token and digest of each run of strings with one anchor."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    sums = hasher.sums(data)
    places = np.arange(len(data) - TOKEN + 1, dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    # The upper half of a key is a token's hash, the lower half prefers the last of equal tokens.
    hashes = (sums[TOKEN:] - sums[:-TOKEN]) * hasher.inverses(len(places))
    least = ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) & ~low) | (low - places)
    width, span = LENGTH - TOKEN + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[width - span :])
    inside = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - np.arange(len(least)) >= LENGTH
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(begins)
    lasts = np.flatnonzero(inside & ~np.r_[inside[1:], False])  # of each row, its last string
    ends = np.minimum(np.r_[starts[1:], len(least)], lasts[np.searchsorted(lasts, starts)] + 1)
    anchors = (low - (least[starts] & low)).astype(np.int64)
    return starts, ends - starts, hasher.substring(sums, anchors, anchors + TOKEN), hasher.substring(sums, starts, ends - 1 + LENGTH)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for rows, data, offsets in chunks(batches, "text"):
        starts, counts, tokens, digests = _runs(data, offsets, hasher)
        first = np.searchsorted(starts, offsets)
        starts = starts - np.repeat(offsets[:-1], np.diff(first))
        runs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pa.array(tokens.view(np.int64)), pa.array(digests.view(np.int64))],
            names=["start", "n", "token", "digest"]))
        whole = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(offsets)), pa.array(whole), runs],
            names=["doc_id", "text_hash", "n_bytes", "sha256", "runs"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that are to be compared."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            own = data[offsets[i] : offsets[i + 1]]
            columns = [[r[k] for r in runs] for k in ("token", "start", "single")]
            parts = [own[r["start"] : r["start"] + r["n"] - 1 + LENGTH].tobytes() for r in runs]
            same = [pa.array([batch.column(c)[i].as_py()] * len(runs), pa.int64()) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2]), pa.array(parts, pa.binary())],
                names=["doc_id", "text_hash", "token", "start", "single", "bytes"])


def tied_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Indexes of the suffixes that equal another one of their group over LENGTH bytes.

    A multikey quicksort: sort each group by one token, split it where tokens differ, and go on to
    the next token with those that are still tied.
    """
    sums, alive = hasher.sums(data), np.arange(len(starts))
    for at in range(0, LENGTH, TOKEN):
        token = hasher.substring(sums, starts[alive] + at, starts[alive] + at + TOKEN)
        order = np.lexsort((token, groups))
        token, groups, alive = token[order], groups[order], alive[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (groups[1:] != groups[:-1])] if len(alive) else np.zeros(0, bool)
        groups = np.cumsum(new)
        tied = np.bincount(groups)[groups] > 1 if len(alive) else new
        groups, alive = groups[tied], alive[tied]
    return alive


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a range, some leading tokens at a time; yields the strings that repeat."""
    hasher, held, size = Hasher(), [], 0

    def repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("bytes"))
        count = np.diff(offsets) - LENGTH + 1
        run = np.repeat(np.arange(batch.num_rows), count)
        within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        tied = np.sort(tied_suffixes(data, offsets[run] + within, mix(batch.column("token").to_numpy().view(np.uint64))[run], hasher))
        tied = tied[batch.column("single").to_numpy(zero_copy_only=False)[run[tied]]]
        first = np.r_[True, (np.diff(tied) > 1) | (np.diff(run[tied]) > 0)] if len(tied) else np.zeros(0, bool)
        begins = tied[first]
        lengths = np.diff(np.r_[np.flatnonzero(first), len(tied)])
        of = batch.take(pa.array(run[begins]))
        start = of.column("start").to_numpy() + within[begins]
        return pa.RecordBatch.from_arrays(
            [of.column("doc_id"), of.column("text_hash"), pa.array(start, pa.int32()), pa.array(lengths, pa.int32())], names=["doc_id", "text_hash", "start", "n"])

    for batch in batches:
        tokens = batch.column("token").to_numpy()
        last = int(np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])[-1]) if len(tokens) else 0
        if held and size > SORTED_BYTES and len(tokens) and (last or tokens[0] != held[-1].column("token")[-1].as_py()):
            yield repeats(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0])
            held, size, batch = [], 0, batch.slice(last)
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
    if held:
        yield repeats(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        kept, removed, spans = [], [], []
        for i, repeats in enumerate(batch.column("repeats")):
            own = data[offsets[i] : offsets[i + 1]]
            edges = np.zeros(len(own) + 1, np.int64)
            starts, counts = (repeats.values.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts - 1 + LENGTH, -1)
            out = np.cumsum(edges[:-1]) > 0
            kept.append(own[~out].tobytes())
            removed.append(int(out.sum()))
            spans.append(int((out & ~np.r_[False, out[:-1]]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "text_hash", "n_removed", "n_spans", "kept"])


def _same(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def _find_repeats(texts: DataFrame, scanned: DataFrame) -> DataFrame:
    """Places (doc_id, text_hash, start, n) of the strings that occur more than once."""
    runs = scanned.select("doc_id", "text_hash", F.inline("runs"))
    shared = runs.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    runs = work.stored(work.rows_in_map(runs, "token", work.bit_map(shared, "token", FILTER_BITS)))
    place = F.struct("doc_id", "text_hash", "start", "n")
    kinds = work.stored(runs.groupBy("token", "digest").agg(F.count("*").alias("copies"), F.min(place).alias("first")))
    whole = runs.join(kinds.where("copies > 1").select("token", "digest"), ["token", "digest"]).select("doc_id", "text_hash", "start", "n")

    mixed = kinds.groupBy("token").agg(F.count("*").alias("kinds")).where("kinds > 1").select("token")
    compared = work.stored(
        kinds.join(mixed, "token").select("first.doc_id", "first.text_hash", F.struct("token", "first.start", "first.n", (F.col("copies") == 1).alias("single")).alias("run"))
        .groupBy("doc_id", "text_hash").agg(F.collect_list("run").alias("runs")))
    needed = work.rows_in_map(texts, "text_hash", work.bit_map(compared, "text_hash", FILTER_BITS)).dropDuplicates(["doc_id", "text_hash"])
    cut = needed.join(compared, _same(needed, compared)).select(needed["doc_id"], needed["text_hash"], "text", "runs").mapInArrow(
        _cut_out, "doc_id long, text_hash long, token long, start int, single boolean, bytes binary")
    ranged = work.stored(cut).repartitionByRange("token").sortWithinPartitions("token")
    return whole.union(ranged.mapInArrow(_sort_range, "doc_id long, text_hash long, start int, n int"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document doc_id, n_bytes, n_removed, n_spans and, where bytes were removed, the bytes kept.

    ``sha256`` is the digest of what is left. A null text counts as empty. Copies are judged alike: a
    text of 200 bytes or more that occurs twice is removed from both rows, also when the rows are
    repeats with the same doc_id. Only doc_id and text are read.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scanned = work.stored(texts.mapInArrow(
        _scan, "doc_id long, text_hash long, n_bytes long, sha256 string, runs array<struct<start int, n int, token long, digest long>>"))
    found = work.stored(_find_repeats(texts, scanned).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("repeats")))
    touched = work.rows_in_map(texts, "text_hash", work.bit_map(found, "text_hash", FILTER_BITS)).dropDuplicates(["doc_id", "text_hash"])
    cut = touched.join(found, _same(touched, found)).select(touched["doc_id"], touched["text_hash"], "text", "repeats").mapInArrow(
        _remove, "doc_id long, text_hash long, n_removed long, n_spans long, kept binary")
    return scanned.join(cut, _same(scanned, cut), "left").select(
        scanned["doc_id"], "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), "sha256").alias("sha256"), "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return remove_repeats(work.read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.col("sha256").alias("kept_sha256"))
