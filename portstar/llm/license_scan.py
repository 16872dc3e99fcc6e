"""License notices in documents.

Two findings per document.  *Phrases* are places where the words of a short
license name stand next to each other.  *Notices* are text blocks (paragraphs,
so that line breaks do not matter) that contain a template's words to a given share, found by an exact set-similarity
join:

1. the words of all templates are ordered by how many documents hold them,
   rarest first, counted over the whole corpus;
2. a block can only reach containment ``t`` of a template with ``n`` words if
   it holds one of the ``n - ceil(t * n) + 1`` rarest (the prefix), so blocks
   meet templates only on those words;
3. a block with fewer than ``ceil(t * n)`` different template words cannot reach
   it either (length), nor can one that holds too few words from the shared
   one on in that order (position);
4. what remains is counted exactly;
5. notices of different licenses share most of their words, so the words that
   name the license must also stand together in the block.

The templates are a short table, so their side of the join is broadcast and
the documents are never shuffled by word.  NULL texts count as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm.text import let, text_or_empty, words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.8

#: Name of a license and the label it stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Blank lines, which in comments can hold signs.
PARAGRAPH = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"

#: Notices as projects put them into files, and the paragraphs that tell license texts apart, with their labels.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit-notice": "Released under the MIT License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2.0": "This program is free software licensed under the GNU General Public License, version 2",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0",
    "bsd-3-clause": "Use of this source code is governed by a BSD style license that can be found in the LICENSE file",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "isc-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-3-clause-text": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "apache-2.0-text": (
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
        "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
        "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such "
        "Derivative Works in Source or Object form"
    ),
    "gpl-text": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works"
    ),
} | {
    f"{label}-or-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} General Public License as published by the Free Software Foundation; either version {version} of the "
        "License, or (at your option) any later version"
    )
    for label, name, version in (
        ("gpl-2.0", "", "2"),
        ("gpl-3.0", "", "3"),
        ("lgpl-2.1", "Lesser", "2.1"),
        ("lgpl-3.0", "Lesser", "3"),
        ("agpl-3.0", "Affero", "3"),
    )
}

#: Words that name the license of a notice and must stand together in it.
NAMES = {
    "apache-2.0": "apache license",
    "mit-notice": "mit license",
    "gpl-3.0": "gnu general public license version 3",
    "gpl-2.0": "gnu general public license version 2",
    "cc-by-4.0": "cc by 4",
    "cc-by-sa-4.0": "cc by sa",
    "cc-by-nc-4.0": "cc by nc",
    "cc-by-nd-4.0": "cc by nd",
    "bsd-3-clause": "bsd style license",
    "mpl-2.0": "mozilla public license",
}

#: More templates than this belong in a table of their own and a shuffled join.
MAX_TEMPLATES = 10_000


def license_words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all other scripts."""
    return words(F.lower(text), SEPARATORS)


def _starts(tokens: Column, phrase: str) -> Column:
    """Positions (from 0) at which the words of ``phrase`` follow each other."""
    first, *rest = phrase.split()
    places = F.filter(
        F.transform(tokens, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull()
    )
    return F.filter(
        places,
        lambda i: F.forall(
            F.array(*[F.coalesce(F.get(tokens, i + k) == w, F.lit(False)) for k, w in enumerate(rest, 1)]),
            lambda equal: equal,
        ),
    )


def _phrase_columns(tokens: Column, phrases: dict[str, str]) -> Column:
    """Struct of the phrase places and labels; texts without any last word are skipped."""


    def places(phrase: str, label: str) -> Column:
        starts = F.transform(_starts(tokens, phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))
        present = F.array_contains(tokens, phrase.split()[-1])
        return F.when(present, starts).otherwise(F.array()).cast("array<struct<at:int,label:string>>")

    found = F.concat(*[places(phrase, label) for phrase, label in phrases.items()])
    return let(
        found,
        lambda f: F.struct(
            F.size(f).cast("bigint").alias("n_base"),
            F.array_min(f["at"]).cast("bigint").alias("first_word"),
            F.array_max(f["at"]).cast("bigint").alias("last_word"),
            F.array_distinct(f["label"]).alias("labels"),
        ),
    )


def word_frequencies(documents: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """Documents that hold each word of ``vocabulary``, counted over the whole corpus."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    held = F.array_intersect(license_words(text_or_empty(F.col(text))), known)
    counts = documents.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in vocabulary} | {row["word"]: row["count"] for row in counts}


def template_table(
    spark, templates: dict[str, str], names: dict[str, str], frequencies: dict[str, int], threshold: float
) -> DataFrame:
    """One row per template and prefix word, with the filters' bounds."""
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"at most {MAX_TEMPLATES} templates can be broadcast")
    rows = []
    for label, notice in templates.items():
        ordered = sorted(set(_split(notice)), key=lambda w: (frequencies.get(w, 0), w))
        least = math.ceil(threshold * len(ordered) - 1e-9)
        name = " ".join(_split(names.get(label, "")))
        rows += [(word, label, name, ordered, least) for word in ordered[: len(ordered) - least + 1]]
    return spark.createDataFrame(rows, "prefix_word string, label string, name string, template array<string>, least int")


def _split(notice: str) -> list[str]:
    kept = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in notice.lower())
    return kept.split()


def _spaced(tokens: Column) -> Column:
    """The words between single spaces, with one at either end."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def find_notices(
    documents: DataFrame,
    templates: dict[str, str],
    threshold: float = THRESHOLD,
    text: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Every paragraph that contains a template to at least ``threshold``, and its license's name if ``names`` has one.

    Returns the ``carry`` columns, ``block`` (from 0), ``label``, ``containment``,
    ``shared_words`` and the words themselves (``matched``).
    """
    spark = documents.sparkSession
    vocabulary = sorted({w for notice in templates.values() for w in _split(notice)})
    frequencies = word_frequencies(documents, vocabulary, text)
    table = template_table(spark, templates, names or {}, frequencies, threshold)
    rarest_first = F.array(*[F.lit(w) for w in sorted(vocabulary, key=lambda w: (frequencies[w], w))])
    prefixes = sorted({row["prefix_word"] for row in table.select("prefix_word").distinct().collect()})
    known = F.array(*[F.lit(word) for word in prefixes])
    blocks = (
        documents.where(F.arrays_overlap(license_words(F.col(text)), known))
        .select(*carry, F.posexplode(F.split(text_or_empty(F.col(text)), PARAGRAPH)).alias("block", "_paragraph"))
        .withColumn("_block", F.array_intersect(rarest_first, license_words(F.col("_paragraph"))))
        .where(F.arrays_overlap("_block", known))
    )
    matched = F.array_intersect("template", "_block")
    pairs = (
        blocks.withColumn("prefix_word", F.explode(F.array_intersect("_block", known)))
        .join(F.broadcast(table), "prefix_word")
        .where(F.size("_block") >= F.col("least"))
        .where(F.size("_block") - F.array_position("_block", F.col("prefix_word")) + 1 >= F.col("least"))
        .withColumn("_shared", F.size(matched))
        .where(F.col("_shared") >= F.col("least"))
        # A block meets a template once for each prefix word they share: keep the rarest.
        .where(F.col("prefix_word") == F.get(matched, F.lit(0)))
        .where((F.col("name") == "") | F.contains(_spaced(license_words(F.col("_paragraph"))), _spaced(F.array("name"))))
    )
    containment = F.col("_shared") / F.size("template")
    return pairs.select(
        *carry, "block", "label", containment.alias("containment"), F.col("_shared").alias("shared_words"), matched.alias("matched")
    )


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
    names: dict[str, str] = NAMES,
) -> DataFrame:
    """License phrases and notices of every document, one row per input row.

    A paragraph can hold several notices.  Notices share most of their words, so
    a label goes if all its words found there also belong to a better match.  ``score`` is the highest containment
    found, 0 without a notice.  Rows that repeat an id are told apart by their
    text.
    """
    body = text_or_empty(F.col(text))
    keyed = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("_text_hash"), body.alias("_text"))
    rank = F.struct("containment", "shared_words", "label")

    def stands(notice: Column) -> Column:
        return ~F.exists(
            "_found",
            lambda other: (other["rank"] > notice["rank"])
            & (F.size(F.array_except(notice["matched"], other["matched"])) == 0),
        )

    notices = (
        find_notices(keyed, templates, threshold, "_text", ("doc_id", "_text_hash"), names)
        .groupBy("doc_id", "_text_hash", "block")
        .agg(F.collect_list(F.struct(rank.alias("rank"), "matched")).alias("_found"))
        .select("doc_id", "_text_hash", F.explode(F.filter("_found", stands)).alias("_notice"))
        .select("doc_id", "_text_hash", "_notice.rank.label", "_notice.rank.containment")
        .groupBy("doc_id", "_text_hash")
        .agg(F.collect_set("label").alias("_notices"), F.max("containment").alias("_containment"))
    )
    scanned = (
        keyed.withColumn("_words", license_words(F.col("_text")))
        .select("doc_id", "_text_hash", "_words")
        .select(
            "doc_id",
            "_text_hash",
            F.size("_words").cast("bigint").alias("n_words"),
            _phrase_columns(F.col("_words"), phrases).alias("_base"),
        )
    )
    found = notices.select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "_notices", "_containment")
    joined = scanned.join(
        found, scanned["doc_id"].eqNullSafe(found["_id"]) & (scanned["_text_hash"] == found["_hash"]), "left"
    )
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id",
        "n_words",
        "_base.n_base",
        "_base.first_word",
        "_base.last_word",
        F.array_join(F.sort_array("_base.labels"), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union("_base.labels", F.coalesce("_notices", none))), ","
        ).alias("labels"),
        F.coalesce("_containment", F.lit(0.0)).alias("score"),
    )
