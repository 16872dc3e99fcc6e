"""Phrases and scores against plain counting.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from portstar.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"


def _plain(rows, minimum, best, longest=5):
    """The same phrases from counts of every phrase in every piece."""
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang] += len(words)
            for i in range(len(words)):
                for m in range(1, min(longest, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + m])] += 1
    frequent = {key: a for key, a in counts.items() if a >= minimum and len(key[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and a >= counts[lang, words[i:j]]:
                    covered.add((lang, words[i:j]))
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) in covered:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:best], 1)
    ]


def _texts(n, seed):
    draw = random.Random(seed)
    words = ["The", "a", "de", "la", "b", "ñandú", "река", "x-1", "\x1c", "日本"]
    fixed = ["New York City hall", "as well as", "a a a a a a a", "one two three four five six seven"]
    for _ in range(n):
        parts = [draw.choice(fixed) if draw.random() < 0.1 else draw.choice(words) for _ in range(draw.randrange(60))]
        yield "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", " ! "]) for p in parts)


def test_phrases_equal_plain_counts(spark):
    draw = random.Random(2)
    rows = [(text, draw.choice(["en", "fr", "und", None])) for text in _texts(600, 4)]
    rows += [(None, "en"), ("", "xx"), ("word", None), *rows[:20]]
    table = spark.createDataFrame([(i, t, lang, "p", "n") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    for minimum, best in ((3, 50), (20, 10_000)):
        found = collocations.find_collocations(table, minimum=minimum, best=best).collect()
        assert sorted(map(tuple, found)) == sorted(_plain(rows, minimum, best))
    assert collocations.find_collocations(table.where("false")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    draw = random.Random(9)
    numbers = []
    for _ in range(300):
        a, n = draw.randrange(100, 10**14), draw.randrange(10**14, 10**16)
        numbers.append((a, n, draw.randrange(a, 10**15), draw.randrange(a, 10**15)))
    numbers.append((100, 10**16, 1000, 10**15))
    table = spark.createDataFrame(numbers, "a bigint, n bigint, l bigint, r bigint")
    for r in table.withColumn("score", collocations.exact_score("a", "n", "l", "r")).collect():
        assert r.score == 1000 * r.a * r.n // (r.l * r.r)
