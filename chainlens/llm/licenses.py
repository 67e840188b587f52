"""License notices in documents, by a set join with notice templates.

Notices are often wrapped, so a text block is a window of words that runs on
over line breaks, and its set holds the hashes of its word pairs. Windows
overlap by half, and half a window is twice as long as the longest template. A
template is found where a block contains enough of its pairs.

Pairs are ordered by how rare they are in all documents. A block that contains a
template must hold one of the template's rarest pairs, its prefix. From the place
of that pair in both sets follows how many more they can share at most, and only
blocks where that is enough are compared in full. Related licenses differ by a
word or two, so of similar templates the one with the most pairs in a block wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.columns import alphanumeric_words, bind, row_key, word_runs
from chainlens.llm.storage import stored

PAIR = 2
PERCENT = 80

# Templates that share this percentage of their pairs are rivals: only the best of them counts.
RIVAL_PERCENT = 50

# The notices that licenses ask authors to put into their works, or their opening words, by label; one on each line.
TEMPLATES = {
    "agpl": "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License
        Licensed under CC BY-NC 4.0""",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License
        Licensed under CC BY-SA 4.0""",
    "gpl": """free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
        This work is licensed under the GNU General Public License, version 3""",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

# Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _places(words: Column, phrase: str, label: str) -> Column:
    parts = phrase.split()
    wanted = F.array(*map(F.lit, parts))
    starts = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.slice(words, i + 1, len(parts)) == wanted)
    return F.transform(starts, lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Sorted array of (place, label) for every place where a phrase stands."""
    none = F.array().cast("array<struct<place:int,label:string>>")

    def search(joined: Column) -> Column:
        found = [F.when(joined.contains(f" {p} "), _places(words, p, label)).otherwise(none) for p, label in phrases.items()]
        return F.sort_array(F.concat(*found))

    return bind(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), search)


def find_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: dict[str, str] | None = None, percent: int = PERCENT) -> DataFrame:
    """(row_key, block, label, containment) for every block that contains
    ``percent`` or more of a template's word pairs and no similar template to a
    higher share. ``templates`` maps labels to notices, one on each line.
    Equal rows share their ``row_key`` and their results."""
    spark = docs.sparkSession
    notices = [(notice, label) for label, lines in (templates or TEMPLATES).items() for notice in lines.splitlines()]
    given = spark.createDataFrame(notices, "template string, label string")
    words = alphanumeric_words(F.col("template"))
    pairs = F.array_distinct(word_runs(words, PAIR)).alias("pairs")
    wanted = stored(given.select("template", "label", F.size(words).alias("n_words"), pairs).where("size(pairs) > 0"), "templates")
    need = F.ceil(F.col("size") * percent / 100)
    parts = wanted.select("template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")).withColumn("need", need)
    half = 2 * (wanted.agg(F.max("n_words")).first()[0] or 1)

    texts = docs.select(row_key(id_column, text_column), word_runs(alphanumeric_words(F.col(text_column)), PAIR).alias("pairs"))
    tokens = texts.select("row_key", F.posexplode("pairs").alias("at", "pair"))
    last = F.floor(F.col("at") / half).cast("int")
    blocks = F.explode(F.sequence(F.greatest(last - 1, F.lit(0)), last)).alias("block")
    known = tokens.join(stored(parts.select("pair").distinct(), "template-pairs"), "pair")
    found = stored(known.select("row_key", blocks, "pair"), "found-pairs")

    # The global order: a pair's rarity, its hash in ties. A template's places follow it, from 1.
    rarity = F.struct("count", "pair")
    counts = found.groupBy("pair").count()
    ordered = parts.join(counts, "pair", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    places = ordered.withColumn("place", F.row_number().over(Window.partitionBy("template").orderBy(rarity)))
    prefixes = places.where("place <= size - need + 1").select("template", "size", "need", "pair", "place", rarity.alias("rarity"))
    candidates = found.join(prefixes, "pair").groupBy("row_key", "block", "template", "size", "need").agg(
        F.min(F.struct("place", "rarity")).alias("first")
    )
    held = found.join(candidates.select("row_key", "block").distinct(), ["row_key", "block"], "left_semi").join(counts, "pair")
    held = held.groupBy("row_key", "block").agg(F.array_sort(F.collect_set(rarity)).alias("held"))
    # Neither set can add more pairs than it has from the first shared one on.
    possible = F.least(F.col("size") - F.col("first.place"), F.size("held") - F.array_position("held", F.col("first.rarity"))) + 1
    shared = F.size(F.array_intersect("pairs", F.col("held.pair")))
    matches = (
        candidates.join(held, ["row_key", "block"])
        .where((F.size("held") >= F.col("need")) & (possible >= F.col("need")))
        .join(wanted, "template")
        .withColumn("containment", shared / F.size("pairs"))
        .where(shared >= F.col("need"))
        .select("row_key", "block", "template", "label", "containment")
    )
    return _best_rivals(matches, parts.select("template", "size", "pair"))


def _best_rivals(matches: DataFrame, parts: DataFrame) -> DataFrame:
    """``matches`` without those that a similar template beats in the same block
    or in one that overlaps it."""
    other = parts.select("pair", F.col("template").alias("rival"))
    rivals = parts.join(other, "pair").where("template <> rival").groupBy("template", "size", "rival").count()
    rivals = rivals.where(F.col("count") * 100 >= F.col("size") * RIVAL_PERCENT).select("template", "rival")
    near = F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block")
    better = matches.select("row_key", near, F.col("template").alias("rival"), F.col("containment").alias("best")).join(rivals, "rival")
    beaten = matches.join(better, ["row_key", "block", "template"]).where("best > containment").select("row_key", "block", "template").distinct()
    return matches.join(beaten, ["row_key", "block", "template"], "left_anti").select("row_key", "block", "label", "containment")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """Per row: (id_column, n_words, places, notices, containment).

    ``places`` are the phrase places with their labels, in word numbers from 0;
    ``notices`` the labels of templates found in a block, and ``containment``
    the highest share of a template found, 0 without any. A null or empty text
    has no words and no findings.
    """
    notices = (
        find_notices(docs, id_column, text_column, templates)
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set("label")).alias("notices"), F.max("containment").alias("containment"))
    )
    words = docs.select(id_column, row_key(id_column, text_column), alphanumeric_words(F.col(text_column)).alias("words"))
    scanned = words.select(id_column, "row_key", F.size("words").alias("n_words"), phrase_places(F.col("words"), PHRASES).alias("places"))
    return scanned.join(notices, "row_key", "left").select(
        id_column,
        "n_words",
        "places",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )
