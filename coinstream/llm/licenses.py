"""Find licence notices in documents, also reworded ones, with a positional index of rare words.

1. Count in how many documents each word of the known notices occurs.
2. Index the rarest words of every notice with their positions in it.
3. Look up these words in every document. Words that stand as far apart as in the notice point to the
   same place of it, so hits are gathered by relative position. A few words more or less do no harm.
4. Where enough of a notice's rare words agree, check that its key phrases stand there in full.

The names of three common licences are also counted wherever they stand. Everything runs in Spark's own
expressions; only documents with hits are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
RARE_WORDS = 4
#: Share of a notice's rare words, weighted by rarity, that must stand in the right places.
AGREEMENT = 0.5
#: How far words may stand from where the notice has them.
DRIFT = 8
#: The score of a document that only names a licence.
NAMED = 0.5

#: Licence names, as words, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of common licence notices: label, words, key phrases.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     ["hereby granted free of charge", "any person obtaining a copy"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ["apache license"]),
    ("gpl", "this work is licensed under the gnu general public license version 3", ["gnu general public license"]),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
     ["gnu general public license"]),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
     ["gnu lesser general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     ["source and binary forms", "following conditions are met"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ["for any purpose with or without fee is hereby granted"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ["creative commons attribution"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software", "public domain"]),
]


def _words() -> Column:
    """The text's words with A-Z lower-cased. A Kelvin sign is the one other letter that would turn into one of a-z."""
    return F.coalesce(F.regexp_extract_all(F.lower(F.replace(F.col("text"), F.lit("K"), F.lit("é"))), F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def rare_words(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """The positional index: word, notice, at (the word's position there) and weight, for each notice's rarest words."""
    known = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    held = documents.select(F.explode(F.array_intersect(_words(), F.lit(known))).alias("word"))
    counts = held.groupBy("word").agg(F.count("*").alias("documents"))
    placed = notices.select("notice", F.posexplode("words").alias("at", "word")).join(counts, "word", "left")
    rarity = F.log((F.lit(documents.count()) + 2) / (F.coalesce("documents", F.lit(0)) + 1))
    ranked = placed.groupBy("notice").agg(F.array_sort(F.collect_list(F.struct((-rarity).alias("rarity"), "word", "at"))).alias("all"))
    return ranked.select("notice", F.inline(F.slice("all", 1, RARE_WORDS))).select("word", "notice", "at", (-F.col("rarity")).alias("weight"))


def _names(hits: str) -> Column:
    """The places (at, label) at which the words of a licence's name are consecutive hits."""
    def label(hit: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, of in NAMES.items():
            stands = F.lit(True)
            for k, word in enumerate(name.split()):
                later = F.get(F.col(hits), i + k)
                stands = stands & (later["word"] == word) & (later["at"] == hit["at"] + k)
            found = F.when(stands, of).otherwise(found)
        return F.struct(hit["at"].alias("at"), found.alias("label"))

    return F.filter(F.transform(hits, label), lambda place: place["label"].isNotNull())


def find_licenses(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, names (at, label), labels (sorted), score.

    ``names`` are the places where a licence is named, by the number of the first word from 0.
    ``labels`` are those of the names and of the notices found. ``score`` is the greatest weighted share
    of a notice's rare words that were found in place, ``NAMED`` at least if a licence is named, else 0.
    A null or empty text has no words; repeated rows give a row each. Only ``doc_id`` and ``text`` are
    read, so other columns may have any name.
    """
    spark = documents.sparkSession
    notices = spark.createDataFrame(
        [(i, label, words.split(), phrases) for i, (label, words, phrases) in enumerate(NOTICES)],
        "notice int, label string, words array<string>, phrases array<string>")
    index = work.stored(rare_words(documents, notices))
    looked_up = sorted({row.word for row in index.select("word").collect()} | {w for name in NAMES for w in name.split()})  # a few per notice

    words = documents.select("doc_id", _words().alias("words"))
    hits = F.filter(F.transform("words", lambda word, at: F.when(word.isin(looked_up), F.struct(at.alias("at"), word.alias("word")))), lambda hit: hit.isNotNull())
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"), "words")
    scanned = work.stored(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "hits", F.when(F.size("hits") > 1, F.col("words")).alias("words")))

    # Two grids of positions, half a step apart, so that near-equal positions share a cell of one of them.
    cell = F.explode(F.array(*[F.struct(F.lit(grid).alias("grid"), F.floor((F.col("start") + grid * DRIFT) / (2 * DRIFT)).alias("cell")) for grid in (0, 1)]))
    pointed = (scanned.where("words is not null").select("row", F.inline("hits")).withColumnRenamed("at", "stands").join(index, "word")
               .select("row", "notice", "at", "weight", (F.col("stands") - F.col("at")).alias("start")).select("*", cell.alias("of"))
               .groupBy("row", "notice", "of", "at").agg(F.max("weight").alias("weight"), F.min("start").alias("start"))
               .groupBy("row", "notice", "of").agg(F.sum("weight").alias("weight"), F.min("start").alias("start")))
    whole = index.groupBy("notice").agg(F.sum("weight").alias("whole"))
    places = (pointed.join(whole, "notice").withColumn("share", F.least(F.col("weight") / F.col("whole"), F.lit(1.0))).where(F.col("share") >= AGREEMENT)
              .join(notices.select("notice", "label", "phrases", F.size("words").alias("length")), "notice")
              .groupBy("row").agg(F.collect_list(F.struct("label", "share", "start", "length", "phrases")).alias("places")))

    def confirmed(place: Column) -> Column:
        around = F.slice(F.col("words"), F.greatest(place["start"] - DRIFT, F.lit(0)) + 1, place["length"] + 3 * DRIFT)
        text = F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" "))
        return F.forall(place["phrases"], lambda phrase: F.contains(text, F.concat(F.lit(" "), phrase, F.lit(" "))))

    notices_found = scanned.select("row", "words").join(places, "row").select("row", F.filter("places", confirmed).alias("places"))
    joined = scanned.select("row", "doc_id", "n_words", _names("hits").alias("names")).join(notices_found, "row", "left")
    labels = F.array_sort(F.array_distinct(F.concat("names.label", F.coalesce("places.label", F.array().cast("array<string>")))))
    score = F.greatest(F.coalesce(F.array_max("places.share"), F.lit(0.0)), F.when(F.size("names") > 0, NAMED).otherwise(0.0))
    return joined.select("doc_id", "n_words", "names", labels.alias("labels"), score.alias("score"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Which licences every document names or quotes."""
    found = find_licenses(work.read(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.at").cast("long").alias("first_word"), F.array_max("names.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
