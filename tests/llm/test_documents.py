"""Text operators against brute-force versions on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coinstream.llm import decontamination, line_templates, link_counts, mixing, near_duplicates, quality, quality_rules, repeated_strings, sharding, toxicity

WORD = re.compile(decontamination.WORD_PATTERN)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = "doc_id bigint, text string, source string, row string, node int, words int, label int"


def _prose(rng, n, vocabulary=600):
    return " ".join(f"{chr(97 + (k := rng.randrange(vocabulary)) % 26)}w{k}é"[: 3 + k % 4] + str(k) for _ in range(n))


def _texts():
    rng = random.Random(5)
    texts = [_prose(rng, rng.choice([1, 4, 40, 90, 300])) for _ in range(60)]
    for i in range(0, 30, 3):  # near copies, exact copies and shared passages
        words = texts[i].split()
        texts += [" ".join(words[:-1] + ["Changed"]), texts[i], _prose(rng, 30) + "\n" + texts[i][:260] + "\n" + _prose(rng, 20)]
    return [*texts, "", None, "  \n ", "...", "ab" * 400, "x y z " * 90, _prose(rng, 30_000), "ÀÉ ½   \U0001f600 🎉x"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    numbered = [(i, t, "big" if i % 3 else f"s{i % 4}", "r", 1, 2, 3) for i, t in enumerate(texts)]
    return [*numbered, numbered[0], (None, "no id " * 20, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_decontamination_equals_brute_force(spark, rows, documents):
    items = [(1, " ".join(rows[2][1].split()[:25])), (2, "ab" * 400), (3, rows[9][1][:80]), (3, None), (4, "?"), (None, "x y z"), (5, rows[2][1].upper())]
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(0, len(words) - 9) or bool(words)):
            windows.setdefault(tuple(words[i : i + 10]), set()).update([str(item)] if item else [])
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_contamination(documents, benchmark)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=repr) == sorted(expected, key=repr)
    left = decontamination.drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((e[0] for e in expected if not e[2]), key=repr)


def test_repeated_strings_equal_brute_force(rows, documents):
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + 200] for _, b in raw for i in range(len(b) - 199))
    expected = []
    for doc_id, b in raw:
        out = [False] * len(b)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                out[i : i + 200] = [True] * 200
        kept = bytes(x for x, o in zip(b, out) if not o)
        spans = sum(o and not (i and out[i - 1]) for i, o in enumerate(out))
        expected.append((doc_id, len(b), sum(out), spans, hashlib.sha256(kept).hexdigest()))
    got = repeated_strings.remove_repeats(documents).drop("kept").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rounds", [1, 3])
def test_near_duplicate_classes_equal_brute_force(rows, documents, rounds):
    sets = []
    for _, text, *_ in rows:
        words = _words(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else None)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    members = {}
    for g, row in zip(group, rows):
        members.setdefault(g, []).append(row[0])
    got = {}
    for r in near_duplicates.near_duplicates(documents, rounds=rounds).collect():
        got.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted((sorted(m, key=repr) for m in members.values()), key=repr) == sorted((sorted(m, key=repr) for m in got.values()), key=repr)
    assert near_duplicates.drop_near_duplicates(documents).count() == len(members)


def _shingle_set(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("rounds", [1, 3])
def test_classes_and_links_of_chains_and_groups_equal_brute_force(spark, rounds):
    """A chain of texts, each like the next one only, and a group of texts with more and more changed words."""
    rng = random.Random(8)
    words = _prose(rng, 300).split()
    chain = [" ".join(words[:i] + [f"new{k}" for k in range(i)] + words[i:]) for i in range(0, 120, 12)]
    group = []
    for i in range(80):
        changed = _prose(random.Random(9), 200).split()
        for at in rng.sample(range(200), i // 6):
            changed[at] = f"other{rng.randrange(50)}"
        group.append(" ".join(changed))
    texts = dict(enumerate(chain + group + group[:7]))
    sets = {i: _shingle_set(t) for i, t in texts.items()}
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    expected = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if alike(a, b) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if c == high else c for i, c in expected.items()}
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), rounds=rounds).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    assert {r.doc_id: r.text_id for r in got} == {a: min(b for b in texts if sets[a] == sets[b]) for a in texts}
    different = {r.text_id for r in got}
    assert {r.doc_id: r.n_links for r in got} == {a: sum(alike(a, b) for b in different if sets[a] != sets[b]) for a in texts}


def test_every_link_of_a_group_counts(spark, tmp_path):
    words = _prose(random.Random(8), 300).split()
    texts = [" ".join([*words, f"ending{i}"]) for i in range(12)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [(r.class_id, r.n_links) for r in near_duplicates.document_classes(spark, str(tmp_path)).collect()] == [(0, 11)] * 12


@pytest.mark.parametrize("block_items", [1 << 20, 300])
def test_similar_sets_of_a_group_are_counted_over_all_pairs(spark, block_items):
    rng = random.Random(3)
    sets = {}
    for i in range(150):  # three groups: many common items, few common items, items of one set only
        base = range(40) if i % 3 else rng.sample(range(400), 30)
        sets[i] = (bytes([i % 3]), {x for x in base if rng.random() > 0.05} | {1000 + i * 10 + k for k in range(rng.randrange(4))})
    sets[150] = (b"alone", {1, 2, 3})
    rows = [(g, i, b"".join(x.to_bytes(8, "little") for x in sorted(s))) for i, (g, s) in sets.items()]
    got = link_counts.count_similar(spark.createDataFrame(rows, "group binary, id long, items binary"), 0.8, block_items).collect()
    assert {r.id: r.n_links for r in got} == {
        i: sum(i != j and g == h and len(s & t) >= 0.8 * len(s | t) for j, (h, t) in sets.items()) for i, (g, s) in sets.items()}


def test_pairs_that_may_reach_the_threshold_stay():
    least = near_duplicates.least_agreements(0.8, 1e-4)
    assert all(0 < least[n] < 0.8 * n for n in least)


def test_quality_rules_equal_brute_force(rows, documents):
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    got = quality_rules.apply_rules(documents).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_host_rates_shrink_small_hosts(spark):
    pages = [("big", i < 20) for i in range(200)] + [("tiny", True)] + [("bad", i > 3) for i in range(200)]
    rates = {r.host: r.host_failure_rate for r in quality_rules.host_rates(spark.createDataFrame(pages, "host string, base_failed boolean")).collect()}
    assert abs(rates["big"] - 0.1) < 0.05 and rates["bad"] > 0.9 and rates["tiny"] < 1


def test_recurring_templates_go_and_other_lines_stay(spark):
    rng = random.Random(2)
    own = [_prose(rng, 12) for _ in range(20)]
    texts = [f"{line}\nPage {i} of {i * 7} printed by user{i}\n\nAll rights reserved here" for i, line in enumerate(own)]
    documents = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents).collect()}
    assert [got[i].text for i in range(20)] == [f"{line}\n" for line in own]
    assert {got[i].n_dropped for i in range(20)} == {2} and got[98].text is None and got[99].text == ""


def _dropped(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.n_dropped for r in line_templates.drop_recurring_lines(documents).orderBy("doc_id").collect()]


def test_templates_that_begin_alike_are_all_found(spark):
    travel = [f"Read more about city{i}x in our travel section" for i in range(12)]
    sports = [f"Read more about team{i}x on the sports page" for i in range(12)]
    others = [f"Read more about a{i} b{i} c{i} d{i} e{i}" for i in range(12)]
    assert _dropped(spark, travel + sports + others) == [1] * 24 + [0] * 12
    assert _dropped(spark, travel + sports[:6]) == [1] * 18


def test_a_template_within_one_document_stays(spark):
    steps = "\n".join(f"Step {i} of the recipe takes {i * 10} minutes" for i in range(9))
    assert _dropped(spark, [steps, "Another text", "Step 1 of the recipe takes 5 minutes"]) == [0, 0, 0]


def test_short_sentences_with_a_common_opening_stay(spark):
    ends = ["gift from grandmother", "lovely warm evening", "mistake he regretted", "quarter past nine", "secret nobody knew", "dog not wolf"]
    assert _dropped(spark, [f"It was a {end}" for end in ends]) == [0] * 6


def test_copies_of_an_article_keep_its_lines(spark):
    rng = random.Random(12)
    article = "\n".join(_prose(rng, 12) for _ in range(6))
    assert _dropped(spark, [article] * 9 + [f"{_prose(rng, 9)}\nShare this page" for _ in range(7)]) == [0] * 9 + [1] * 7


def _templates_by_hand(texts, least):
    """Number of lines each text loses: the tree of templates worked out over lists."""
    tokens, holders, leaves = {}, {}, {}
    for text in set(texts):
        for line in {x for x in text.split("\n") if x.strip()}:
            tokens[line] = line.split()
            holders.setdefault(line, set()).add(text)
    for line, words in tokens.items():
        leaves.setdefault((len(words), *["<*>" if re.search("[0-9]", w) else w for w in words[:3]]), []).append(line)
    gone, size = {x for x in tokens if len(holders[x]) >= least}, lambda lines: sum(len(holders[x]) for x in lines)
    waiting = list(leaves.values())
    while waiting:
        lines = waiting.pop()
        if size(lines) < least or len(lines) < 2:
            continue
        template = []
        for at in range(len(tokens[lines[0]])):
            counts = Counter()
            for x in lines:
                counts[tokens[x][at]] += len(holders[x])
            n, token = max((n, t) for t, n in counts.items())
            template.append(token if 2 * n > size(lines) else None)
        follow = [x for x in lines if sum(a == b for a, b in list(zip(tokens[x], template))[3:]) >= 0.5 * (len(template) - 3)]
        if len(set().union(*[holders[x] for x in follow])) >= least:
            gone |= set(follow)
        rest, counts = [x for x in lines if x not in follow], Counter()
        new = lambda x: [(at, t) for at, t in enumerate(tokens[x]) if t != template[at]]
        for x in rest:
            for key in new(x):
                counts[key] += len(holders[x])
        branches = {}
        for x in rest:
            if best := max(((counts[key], *key) for key in new(x) if counts[key] >= least), default=None):
                branches.setdefault(best[1:], []).append(x)
        waiting += branches.values()
    return [sum(line in gone for line in text.split("\n")) for text in texts]


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(14)
    words = [f"w{chr(97 + i)}" for i in range(6)] + ["5", "17"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 8))) for _ in range(rng.randrange(1, 7))) for _ in range(150)]
    texts += texts[:40] + [texts[3]] * 8
    expected = _templates_by_hand(texts, 5)
    assert _dropped(spark, texts) == expected and 0 < sum(expected) < sum(t.count("\n") + 1 for t in texts)


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.0, "c": 0.01, "d": 1.99}, {f"s{i}": 500**0.5 for i in range(20)}, {"a": 0.7, "b": 0.2, "c": 0.1}])
def test_schedule_never_deviates_by_a_block(weights):
    """Over many periods; a block is two turns."""
    shares, endless = mixing.exact_shares(weights), dict.fromkeys(weights, 1 << 60)
    total, done, place = sum(shares.values()), Counter(), 0
    for period in range(25):
        for source, turn, at in sorted(mixing.schedule_period(shares, endless, period), key=lambda row: row[2]):
            assert (at, turn) == (place, done[source])
            done[source], place = done[source] + 1, place + 1
            assert all(abs(done[s] * total - place * share) < 2 * total for s, share in shares.items())
    assert place == 25 * mixing.PERIOD


def test_sources_keep_their_turns_when_others_run_out(spark):
    taken = {}
    for row in mixing.schedule(spark, {"a": 1.0, "b": 1.0, "c": 2.0}, {"a": 3, "b": 5000, "c": 10_000}).collect():
        taken.setdefault(row["_source"], {})[row["_block"]] = row["_turn"]
    assert [sorted(taken[s]) for s in "abc"] == [list(range(n)) for n in (3, 5000, 10_000)]
    assert len({t for turns in taken.values() for t in turns.values()}) == 15_003
    assert all(4 * j <= turn < 4 * j + 4 for j, turn in taken["b"].items())


def test_mixing_keeps_every_row(rows, documents):
    mixed = mixing.with_turns(documents, {"big": 2.0, "s0": 1.0}, block_rows=4)  # the other sources have no weight
    assert mixed.count() == len(rows)
    assert mixed.where("source in ('big', 's0')").groupBy("turn", "place").count().where("count > 1").count() == 0
    assert mixing.mix_corpus(documents).columns == documents.columns


def test_shards_keep_the_mix_after_storage(spark, tmp_path):
    made = [(i, f"text {i}", "hot" if i % 10 else f"s{i % 4}") for i in range(4000)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(made, "doc_id bigint, text string, source string"), str(tmp_path))
    mixed.write.parquet(str(tmp_path / "mixed"))
    shuffled = spark.read.parquet(str(tmp_path / "mixed")).orderBy(F.xxhash64("doc_id"))  # storage need not keep the order
    got = corpus_pipeline.shard(spark, shuffled, str(tmp_path)).collect()
    assert len(got) == 4000 and len({(r.turn, r.place) for r in got}) == 4000
    weights = {"hot": 3600**0.5, "s0": 200**0.5, "s2": 200**0.5}
    first = Counter(r.source for r in got if r.turn < 30)  # all sources last that long
    assert all(abs(first[s] - 240 * w / sum(weights.values())) < mixing.BLOCK_ROWS for s, w in weights.items())


def test_sharding_keeps_the_turns_of_the_mix(spark, tmp_path):
    made = [(i, f"text {i}", "hot" if i % 10 else f"s{i % 4}") for i in range(900)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(made, "doc_id bigint, text string, source string"), str(tmp_path))
    part = mixed.where("doc_id % 3 > 0")  # scheduled anew, these documents would get other turns
    turns = lambda rows: sorted((r.doc_id, r.turn, r.place) for r in rows.collect())
    sharded = corpus_pipeline.shard(spark, part, str(tmp_path))
    assert turns(sharded) == turns(part) and len(turns(part)) == 600
    assert sharded.columns == [*mixed.columns, "shard"]


def test_rebalancing_edits_the_map(spark, documents, tmp_path):
    rng = random.Random(1)
    loads = [rng.randrange(1000) for _ in range(sharding.SLOTS)]
    first = sharding.rebalance(loads, 7)
    assert sharding.rebalance(loads, 7, first) == first
    grown = sharding.rebalance(loads, 8, first)
    moved = [(a, b) for a, b in zip(first, grown) if a != b]
    assert {b for _, b in moved} == {7} and len(moved) < sharding.SLOTS / 6
    path = str(tmp_path / "map")
    assert sharding.update_map(documents, path, 4)[0] == 1 and sharding.update_map(documents, path, 4)[0] == 1
    version, owner = sharding.update_map(documents, path, 5)
    assert version == 2 and sharding.read_map(spark, path) == (2, owner) and set(sharding.read_map(spark, path, 1)[1]) <= set(range(4))


def test_grown_data_keeps_most_documents_in_their_shard(spark, tmp_path):
    root = str(tmp_path)
    documents = lambda n: spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") * 7 % 900).cast("int")).alias("text"), F.lit("s").alias("source"))
    for job in (lambda: sharding.sharded_documents(spark, root), lambda: corpus_pipeline.shard(spark, spark.read.parquet(f"{root}/documents.parquet"), root)):
        found = []
        for n in (20_000, 22_000):
            documents(n).write.mode("overwrite").parquet(f"{root}/documents.parquet")
            found.append({r.doc_id: r.shard for r in job().select("doc_id", "shard").collect()})
        assert sum(found[1][d] != shard for d, shard in found[0].items()) < 2000


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(4)
    texts = [(i, _prose(rng, 80) + (" you dreadful blockhead " if i % 2 else " ") + _prose(rng, 40), i % 2) for i in range(400)]
    junk = [(i, _prose(rng, 150) if i % 2 else " ".join(w.upper() + "$$$" for w in _prose(rng, 150).split()), i % 2) for i in range(400)]
    for module, made in ((toxicity, texts), (quality, junk)):
        model, _ = module.fit(spark.createDataFrame(made[:300], "doc_id int, text string, label int").drop("doc_id"))
        held_out = spark.createDataFrame([*made[300:], (900, None, 0), (901, "", 0)], "doc_id bigint, text string, label int")
        scores = {r.doc_id: r.score for r in module.score(held_out, model).collect()}
        assert len(scores) == 102 and all(0 <= s <= 1 for s in scores.values())
        assert sum((scores[i] > 0.5) == bool(label) for i, _, label in made[300:]) >= 95


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        decontamination.drop_contaminated(none, benchmark), near_duplicates.drop_near_duplicates(none), repeated_strings.remove_repeats(none),
        quality_rules.apply_rules(none), line_templates.drop_recurring_lines(none), mixing.mix_corpus(none), sharding.shard_corpus(none),
        quality.drop_poor_documents(none, none, labels),
    ):
        assert result.count() == 0
    assert decontamination.drop_contaminated(documents, benchmark).count() == documents.count()
