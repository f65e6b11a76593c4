"""Find licence statements in documents: exact phrases, and blocks that contain most of a known notice.

Notices are compared with every text block as sets of words. Words are ordered by how many
documents have them, the rarest first. To contain enough of a notice, a block must
have one of its first few words in that order (prefix filter), must have enough words
of any notice (length filter), and enough words must follow the common one in both
(positional filter). Only pairs that pass are compared in full, and no pair that meets
the threshold is lost.

Blocks are sentences and lines, and also overlapping runs of words across line ends, as
notices in source files are wrapped. Such a run holds more than one notice's length, so
there the words must also stand close together.

Everything here is built-in DataFrame functions; only the notices' own words, a fixed
number, are collected with their frequencies.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import table, whole_texts
from txrisk.llm.line_templates import UNIT_END

#: Phrases that name a licence, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Sentences by which works state their licence, and its label.
NOTICES = [
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "this library is free software you can redistribute it under the terms of the gnu lesser general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("all-rights-reserved", "all rights reserved"),
]
THRESHOLD = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The text's words in lower case (A to Z only) with one space between."""
    return F.trim(F.regexp_replace(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), NOT_WORD, " "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Words of every text, and the places where a phrase's words stand in a row."""
    rows = docs.withColumn("words", plain_words(F.col("text"))).withColumn("n_words", F.when(F.col("words") == "", 0).otherwise(spaces(F.col("words")) + 1).cast("long"))
    # Every word gets a space of its own on either side, so that neighbouring places don't share one.
    some = reduce(lambda a, b: a | b, [F.contains("words", F.lit(p)) for p in phrases])
    rows = rows.withColumn("apart", F.when(some, F.concat(F.lit(" "), F.replace("words", F.lit(" "), F.lit("  ")), F.lit(" "))))
    found = []
    for phrase, label in phrases.items():
        apart = " " + phrase.replace(" ", "  ") + " "
        before, after = F.substring_index("apart", apart, 1), F.substring_index("apart", apart, -1)
        found.append(
            F.when(
                F.contains("apart", F.lit(apart)),
                F.struct(
                    F.lit(label).alias("label"),
                    F.regexp_count("apart", F.lit(f"(?={apart})")).cast("long").alias("n"),
                    (spaces(before) / 2).cast("long").alias("first"),
                    (F.col("n_words") - spaces(after) / 2 - len(phrase.split())).cast("long").alias("last"),
                ),
            )
        )
    return rows.withColumn("found", F.when(some, F.array_compact(F.array(*found))).otherwise(F.array().cast("array<struct<label:string,n:long,first:long,last:long>>"))).select(
        *[c for c in docs.columns if c != "text"],
        "n_words",
        F.aggregate("found", F.lit(0).cast("long"), lambda total, f: total + f["n"]).alias("n_base"),
        F.array_min(F.transform("found", lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform("found", lambda f: f["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(F.transform("found", lambda f: f["label"]))).alias("base"),
    )


def containing_blocks(docs: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """(the key columns of ``docs``, label, containment) for every block that has enough of a notice's words."""
    keys = [c for c in docs.columns if c != "text"]
    every = sorted({w for _, notice in notices for w in notice.split()})
    present = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, every)), F.split(plain_words(F.col("text")), " "))).alias("word"))
    often = {r[0]: r[1] for r in present.groupBy("word").count().collect()}
    order = sorted(every, key=lambda w: (often.get(w, 0), w))
    rows, prefix = [], set()
    for i, (label, notice) in enumerate(notices):
        words = sorted(set(notice.split()), key=order.index)
        needed = ceil(threshold * len(words) - 1e-9)
        first = words[: len(words) - needed + 1]
        prefix |= set(first)
        rows += [(i, label, words, needed, at, word) for at, word in enumerate(first)]
    start = docs.sparkSession.createDataFrame(rows, "notice int, label string, notice_words array<string>, needed int, notice_at int, word string")
    likely = F.lower("text").rlike("|".join(sorted(prefix)))
    # Every run of twice the longest notice lies within one of the overlapping blocks.
    step = 2 * max(len(notice.split()) for _, notice in notices)
    runs = F.regexp_extract_all(F.concat(plain_words(F.col("text")), F.lit(" ")), F.lit(f"(?=((?:[^ ]++ ){{1,{2 * step}}}+))(?:[^ ]++ ){{1,{step}}}+"), 1)
    joined = F.when(F.contains("text", F.lit("\n")), runs).otherwise(F.array().cast("array<string>"))
    units = F.transform(F.split("text", UNIT_END), lambda unit: F.struct(unit.alias("block"), F.lit(False).alias("joined")))
    joined = F.transform(joined, lambda run: F.struct(run.alias("block"), F.lit(True).alias("joined")))
    blocks = docs.where(likely).select(*keys, F.inline(F.concat(units, joined))).where(F.lower("block").rlike("|".join(sorted(prefix))))
    # In the common order, as array_intersect keeps the order of its first array.
    in_order = F.array_intersect(F.array(*map(F.lit, order)), F.split(plain_words(F.col("block")), " "))
    blocks = blocks.select(*keys, in_order.alias("block_words"), F.when(F.col("joined"), F.col("block")).alias("run"))
    blocks = blocks.where(F.size("block_words") >= min(r[3] for r in rows))
    # A few rows for each notice: small enough to broadcast.
    pairs = blocks.select(*keys, "block_words", "run", F.posexplode("block_words").alias("block_at", "word")).join(F.broadcast(start), "word")
    rest = F.least(F.size("notice_words") - F.col("notice_at"), F.size("block_words") - F.col("block_at"))
    first_common = F.size(F.array_intersect(F.slice("notice_words", F.lit(1), F.col("notice_at")), F.col("block_words"))) == 0
    pairs = pairs.where((F.size("block_words") >= F.col("needed")) & (rest >= F.col("needed")) & first_common)
    common = F.size(F.array_intersect("notice_words", "block_words"))
    # In a run across lines, the most of the notice's words that stand within twice its length.
    run = F.split(F.trim("run"), " ")
    close = F.transform(F.sequence(F.lit(1), F.size(run)), lambda i: F.size(F.array_intersect("notice_words", F.slice(run, i, 2 * F.size("notice_words")))))
    pairs = pairs.where(common >= F.col("needed")).withColumn("common", F.when(F.col("run").isNull(), common).otherwise(F.array_max(close)))
    return pairs.where("common >= needed").select(*keys, "label", (F.col("common") / F.size("notice_words")).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence labels of every document.

    Words are runs of letters, digits and characters beyond ASCII; A to Z count as lower
    case. ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are
    the least and greatest start (NULL without any), ``base_labels`` their labels. ``labels``
    adds those of notices of which a block has at least ``threshold`` of the words, wrapped
    over lines or not.
    ``score`` is 1 for a phrase, else the highest such share, else 0. A NULL text is an
    empty one; rows with equal doc_id and text get equal results, and none is lost.
    """
    rows = whole_texts(docs).withColumns({"_doc": F.coalesce("doc_id", F.lit(-1)), "_text": F.xxhash64("text")})
    base = phrase_places(rows, phrases)
    matches = containing_blocks(rows.select("_doc", "_text", "text"), notices, threshold)
    more = matches.groupBy("_doc", "_text").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return base.join(more, ["_doc", "_text"], "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of the table ``documents``."""
    return scan_licenses(table(spark, folder, "documents"))
