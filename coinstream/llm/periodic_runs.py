"""Find stretches of words that repeat periodically, such as a paragraph pasted five times in a row.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least two
periods long, that cannot be extended. Runs are found with a suffix automaton. The suffixes of the
first i words are a path of its suffix-link tree. Appending a word walks that path to the root, as the
access operation of a link-cut tree does, and recolours it with the word's number. The old colours
fall into segments: the suffixes of a segment, whose lengths form an interval, all ended last at the
same earlier word. If the distance to that word lies in the interval, the text ends in a square: a
stretch that is repeated immediately. Squares are then extended to runs.

Each text is independent, so one pass over the documents without a shuffle does all of the work. Only
the parts of a text in which some six words in a row occur twice are given to the automaton; no run
of the least length lies elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm.arrow_text import Hasher, chunks, mix, run_hashes, words
from coinstream.tasks import ship_module

#: Words in the shortest run. A run repeats at least half as many words in a row.
LEAST_WORDS = 12

ship_module(__name__)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _suffix_automaton(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Per state its longest string's length and its suffix link, and the state of each prefix of the text."""
    moves: list[dict[int, int]] = [{}]
    length, link, prefixes = [0], [-1], []
    last = 0
    for word in text:
        new = len(length)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if length[target] > length[state] + 1:
                copy = len(length)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top state of each state's heavy path, so that any walk to the root crosses few paths."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy, top = [1] * len(length), [0] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        if size[state] > size[heavy[link[state]]] or heavy[link[state]] == 0:
            heavy[link[state]] = state
    for state in order[1:]:
        top[state] = top[link[state]] if heavy[link[state]] == state else state
    return top


def squares(text: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs (last word, period) of the squares in a text, whose repeated part is not itself periodic."""
    length, link, prefixes = _suffix_automaton(text)
    top = _heavy_paths(length, link)
    colours: dict[int, list[tuple[int, int]]] = {}  # per path its segments, shortest strings last: (greatest length, last end)
    for end, state in enumerate(prefixes):
        while state > 0:
            first, reach = top[state], length[state]
            segments = colours.setdefault(first, [])
            shorter = length[link[first]] if first else 0
            while segments and shorter < reach:
                longest, before = segments[-1]
                if shorter < end - before <= min(longest, reach):
                    yield end, end - before
                if longest > reach:
                    break
                shorter = longest
                segments.pop()
            segments.append((reach, end))
            state = link[first] if first else 0


def runs(text: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of at least ``least`` words, by start and period."""
    found, known = [], {}
    for end, period in squares(text):
        if end < known.get(period, 0):
            continue  # part of a run that was extended before
        start, stop = end - 2 * period + 1, end + 1
        while start > 0 and text[start - 1] == text[start - 1 + period]:
            start -= 1
        while stop < len(text) and text[stop] == text[stop - period]:
            stop += 1
        known[period] = stop
        if stop - start >= least:
            found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive_stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches [from, to) of words outside of which no run can have a part; none crosses a row.

    A run of ``least`` words repeats half as many at the distance of its period. So both places lie
    in one stretch of words covered by windows that occur twice, which is then examined once more.
    """
    size = least // 2
    places = np.arange(max(len(hashes) - size + 1, 0))
    part = np.searchsorted(first, np.arange(len(hashes)), "right")
    windows = run_hashes(hashes, places, size)
    for _ in range(3):
        inside = part[places] == part[places + size - 1]
        places, windows = places[inside], windows[inside]
        _, kind, count = np.unique(mix(windows + part[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
        places, windows = places[count[kind] > 1], windows[count[kind] > 1]
        if not len(places):
            return []
        new = np.r_[True, (np.diff(places) > size) | (np.diff(part[places]) > 0)]
        starts, ends = places[new], np.r_[places[:-1][new[1:]], places[-1]] + size
        long = ends - starts >= least
        part = np.zeros(len(hashes), np.int64)
        for number, (a, b) in enumerate(zip(starts[long], ends[long])):
            part[a:b] = number + 1
        held = part[places] > 0
        places, windows = places[held], windows[held]
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def _collapse(least: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for rows, data, offsets in chunks(batches, "text"):
            inside = ~_SPACE[data]
            starts, ends, first = words(inside, offsets)
            hashes = hasher.substring(hasher.sums(data), starts, ends)
            found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            repeated = np.zeros(len(starts) + 1, np.int64)
            for a, b in _repetitive_stretches(hashes, first, least):
                row = int(np.searchsorted(first, a, "right")) - 1
                for start, length, period in runs(hashes[a:b].tolist(), least):
                    found[row].append({"start": a + start - int(first[row]), "length": length, "period": period})
                    repeated[a + start + period] += 1
                    repeated[a + start + length] -= 1
            kept = np.cumsum(repeated[:-1]) == 0

            # What stays is each kept word and one space between two of them.
            out = inside.copy()
            steps = np.zeros(len(data) + 1, np.int64)
            steps[starts[~kept]] += 1
            np.subtract.at(steps, ends[~kept], 1)
            out &= np.cumsum(steps[:-1]) == 0
            staying = np.flatnonzero(kept)
            row_of = np.searchsorted(first, staying, "right")
            spaces = ends[staying[:-1][row_of[:-1] == row_of[1:]]]
            text = data.copy()
            text[spaces], out[spaces] = 32, True
            sizes = np.r_[0, np.cumsum(out)][offsets]
            collapsed = pa.Array.from_buffers(pa.large_string(), rows.num_rows, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[out])])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(found, kind), collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return collapse


def collapse_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, runs (start, length, period; by start and period), collapsed.

    Words are separated by white space of ASCII and numbered from 0. A run's period is its smallest,
    and it has at least ``least`` words and two periods. ``collapsed`` is the text with one space
    between words and only the first period of each run. A null or empty text has no words; repeated
    rows give a row each. Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _collapse(least), "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its longest run, the number of runs, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
