"""License notices in texts, found by diagonal voting over word pairs.

Every pair of neighbouring words in a document is looked up among the pairs of
all license phrases. A match votes for the diagonal "place in the document
minus place in the phrase". A phrase copied word for word puts all its votes
on one diagonal; words left out or added move the rest to a neighbouring one,
so near diagonals are merged before a span is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short phrases that must stand word for word, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# License notices and the labels of the licenses; small changes are allowed.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS": "apache-2.0",
    "Released under the MIT License": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2.0",
}

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHIFT = 3  # words that may be missing or added between two parts of a notice
COVERED = 0.8  # share of a notice's word pairs that must be there


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, in lower case; an empty array without text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")


def pairs(words: Column) -> Column:
    """Each word with the next one; the last word gives null, so there is an element for every word."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every phrase: its hash and text, its place, the phrase's label and length."""
    rows = [(text, label, exact) for texts, exact in ((phrases, True), (notices, False)) for text, label in texts.items()]
    return (
        spark.createDataFrame(rows, "phrase string, label string, exact boolean")
        .withColumn("n_pairs", F.size(words(F.col("phrase"))) - 1)
        .select("phrase", "label", "exact", "n_pairs", F.posexplode(pairs(words(F.col("phrase")))).alias("at", "template_pair"))
        .filter(F.col("template_pair").isNotNull())
        .withColumn("template_hash", F.xxhash64("template_pair"))
    )


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and
    ``spans``, an array of (label, exact, first_word, last_word, covered).
    Null, empty and wordless texts have no spans. Repeated rows and null ids
    each keep their own row; other columns are not read.
    """
    spark = docs.sparkSession
    table = templates(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    # Each text's last element pairs with nothing. It stands for the text itself, so that texts without a match stay.
    itself = spark.createDataFrame([("", "", False, 1, 0, "", 0)], table.schema).withColumn("template_hash", F.xxhash64(F.lit("")))
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col(text)).alias("words"))
        .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(pairs(F.col("words"))).alias("place", "pair"))
        .withColumn("pair", F.coalesce("pair", F.lit("")))
        .join(F.broadcast(table.union(itself)), (F.xxhash64("pair") == F.col("template_hash")) & (F.col("pair") == F.col("template_pair")))
    )
    document = ["row", "doc_id", "n_words"]
    phrase = ["phrase", "label", "exact", "n_pairs"]
    diagonals = (
        found.repartition("row")  # one shuffle for all that follows; only matches are sent
        .groupBy(*document, *phrase, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("apart").over(along))
        .groupBy(*document, *phrase, "part")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("covered", F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs")))
    )
    close = F.col("last") - F.col("first") < F.col("n_pairs") + 2 * SHIFT
    verified = (F.col("phrase") != "") & F.when(F.col("exact"), F.col("votes") == F.col("n_pairs")).otherwise((F.col("covered") >= COVERED) & close)
    span = F.struct("label", "exact", F.col("first").cast("long").alias("first_word"), (F.col("last") + 1).cast("long").alias("last_word"), "covered")
    return spans.groupBy(*document).agg(F.sort_array(F.collect_list(F.when(verified, span))).alias("spans")).drop("row")
