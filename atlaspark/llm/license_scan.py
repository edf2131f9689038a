"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of every document is joined by its hash to the
places where license templates hold the same pair. Each match votes for a
diagonal: the place in the document less the place in the template. An exact
copy puts all votes on one diagonal; inserted or missing words shift the rest to
a neighbouring one, so diagonals close to each other are merged into a span. A
span is taken if it covers enough of the template within a fitting length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atlaspark.sources.tables import load

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that may be reworded a little, and their labels.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}
#: Diagonals at most so far apart belong to one span.
GAP = 3
#: Share of a notice's word pairs that a span must hold.
COVERAGE = 0.8

# Words are runs of digits, a-z and characters beyond ASCII.
_WORDS = r"array_remove(split(lower(text), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), '')"
_PAIRS = "slice(zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b)), 1, greatest(size(words) - 1, 0))"


def template_pairs(spark: SparkSession) -> DataFrame:
    """template, label, exact, n_pairs, pair, at: every neighbouring word pair of the phrases and notices (a fixed, small table)."""
    rows = [(t, label, t in PHRASES) for t, label in (PHRASES | NOTICES).items()]
    templates = F.explode(F.array(*[F.struct(F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(e).alias("exact")) for t, label, e in rows]))
    words = spark.range(1).select(templates.alias("t")).select("t.*").select("text", "label", "exact", F.expr(_WORDS).alias("words"))
    pairs = words.select(F.col("text").alias("template"), "label", "exact", F.expr(_PAIRS).alias("pairs"))
    return pairs.select("template", "label", "exact", F.size("pairs").alias("n_pairs"), F.posexplode("pairs").alias("at", "pair"))


def find_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words and ``found``, an array of (label, exact, first_word, coverage) spans.

    Null text counts as empty. Each of several equal rows gets its own result.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.expr(_WORDS).alias("words")
    )
    pairs = words.select("row", "doc_id", F.size("words").alias("n_words"), F.expr(_PAIRS).alias("pairs"))
    # A last entry without a hash keeps documents without any match.
    pairs = pairs.select("row", "doc_id", "n_words", F.posexplode(F.array_append("pairs", F.lit(None).cast("long"))).alias("place", "pair"))
    votes = (
        pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left")
        .where("template is not null or pair is null")
        .select("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "at", (F.col("place") - F.col("at")).alias("diagonal"))
        .repartition("row")
    )
    lines = votes.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "diagonal").agg(F.collect_list("at").alias("at"))
    # Neighbouring diagonals of a notice become one span; a phrase must have all its words in place on one.
    by_diagonal = W.partitionBy("row", "template").orderBy("diagonal")
    starts = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > GAP, F.lit(True))
    spans = lines.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(by_diagonal))
    spans = spans.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("covered"),
        F.min(F.col("diagonal") + F.array_min("at")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("at")).alias("last"),
        F.min("diagonal").alias("start"),
    )
    coverage = F.col("covered") / F.col("n_pairs")
    fits = F.when(F.col("exact"), F.col("covered") == F.col("n_pairs")).otherwise(
        (coverage >= COVERAGE) & (F.col("last") - F.col("first") < 1.5 * F.col("n_pairs") + GAP)
    )
    span = F.struct("label", "exact", F.when(F.col("exact"), F.col("start")).otherwise(F.col("first")).cast("long").alias("first_word"), coverage.alias("coverage"))
    return spans.groupBy("row", "doc_id", F.col("n_words").cast("long").alias("n_words")).agg(F.collect_list(F.when(fits, span)).alias("found")).drop("row")


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, with the places of plainly named licenses and the best coverage of a template."""

    def labels(spans: str) -> Column:
        return F.expr(f"array_join(array_sort(array_distinct(transform({spans}, s -> s.label))), ',')")

    found = find_notices(load(spark, base_dir, "documents")).withColumn("named", F.expr("filter(found, s -> s.exact)"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.expr("array_min(transform(named, s -> s.first_word))").alias("first_word"),
        F.expr("array_max(transform(named, s -> s.first_word))").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("found").alias("labels"),
        F.expr("coalesce(array_max(transform(found, s -> s.coverage)), 0d)").alias("score"),
    )
