"""Repeated passages against a comparison of all windows.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re

from portstar.llm import repeats

SCHEMA = "doc_id bigint, text string, kept string, key string"


def _plain(rows, length):
    """Kept words, number of words and of removed ones for every row."""
    order = {key: (key is None, key or 0) for key, _ in rows}
    first, results = {}, []
    split = [(key, re.findall("[^ \t-\r]+", text or "")) for key, text in rows]
    for key, words in split:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, order[key]), order[key])
    for key, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < order[key]:
                gone.update(range(i, i + length))
        results.append((key, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(results, key=str)


def _corpus(n, seed):
    """Texts over few and over many words, with passages, copies, runs and periodic lines."""
    draw = random.Random(seed)
    few, many = ["a", "b", "ж"], [f"w{i}" for i in range(3000)]
    passages = [[draw.choice(many) for _ in range(draw.choice([12, 13, 14, 30, 90]))] for _ in range(12)]
    passages += [["run"] * 40, ["x", "y"] * 20, ["p", "q", "q"] * 9, [draw.choice(few) for _ in range(60)]]
    for _ in range(n):
        words = []
        for _ in range(draw.randrange(6)):
            kind = draw.random()
            if kind < 0.5:
                passage = draw.choice(passages)
                start = draw.randrange(3)
                words += passage[start : len(passage) - draw.randrange(3)]
            else:
                words += [draw.choice(few if kind < 0.6 else many) for _ in range(draw.randrange(40))]
        yield "".join(w + draw.choice([" ", " ", "\n", "\t ", "\x0b"]) for w in words)


def test_passages_equal_a_comparison_of_all_windows(spark):
    texts = list(_corpus(400, 1))
    texts += texts[:40] + [None, "", " ", "one", " ".join(f"long{i % 5000}" for i in range(20_000))]
    keys = [None, None, 7, 7, *range(8, len(texts) + 4)]
    random.Random(3).shuffle(keys)
    rows = list(zip(keys, texts, strict=True))
    table = spark.createDataFrame([(k, t, "replaced", "x") for k, t in rows], SCHEMA).repartition(6)
    for length in (13, 5):
        found = repeats.remove_repeats(table, length=length)
        assert found.columns == ["doc_id", "text", "key", "kept", "n_words", "n_removed"]
        got = found.select("doc_id", "kept", "n_words", "n_removed").collect()
        assert sorted(map(tuple, got), key=str) == _plain(rows, length)
    assert repeats.remove_repeats(table.where("false")).count() == 0
