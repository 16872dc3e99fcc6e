"""Operators that run on Arrow batches, against the libraries or brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest

from portstar.llm import (
    decontaminate,
    near_duplicates,
    quality_model,
    sentence_pieces,
    token_counts,
    web_archive,
)

SIGNS = "abcde THE the\n\t\r\x0b\x00\x1c\x85\xa0 　é日本ñ'sll123½²_-!?  \U0001f600▁aaaa     ḍżð"
SCHEMA = "doc_id bigint, text string, _row string, key string"


def odd_texts(n, seed=3):
    draw = random.Random(seed)
    return [
        "", " ", "  a", "<s>", "x<|endoftext|> y", "a" * 3000, " " * 500 + "x", "\n\n a",
        *["".join(draw.choice(SIGNS) for _ in range(draw.randrange(1, 60))) for _ in range(n)],
    ]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return folder


def test_token_counts_equal_the_library(spark, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    texts = odd_texts(1500)
    rows = token_counts.count_tokens(table(spark, [*texts, None]), path).collect()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [r.n_tokens for r in sorted(rows)] == [*expected, 0]
    assert [r.n_bytes for r in sorted(rows)] == [*[len(t.encode()) for t in texts], 0]


def test_sentence_pieces_equal_the_library(spark, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    texts = odd_texts(1500)
    rows = sorted(sentence_pieces.encode(table(spark, [*texts, None]), path, decoded=True).collect())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = library.encode(texts, num_threads=1)
    assert [r.ids for r in rows] == [*expected, []]
    assert [r.decoded for r in rows] == [*library.decode(expected), ""]


def _similarity(a, b):
    sets = []
    for text in (a, b):
        words = text.split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 120))) for _ in range(60)]
    for base in texts[:40]:
        words = base.split()
        for _ in range(draw.randrange(3)):
            edited = list(words)
            edited[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(edited))
    texts += [texts[0]] * 30 + ["", None, "few words"]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            a, b = texts[i] or "", texts[j] or ""
            if a == b or _similarity(a, b) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    rows = near_duplicates.find_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: root(i) for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts).union(table(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in range(len(texts))})
    assert kept.columns == ["doc_id", "text", "_row", "key"]


def test_no_link_inside_a_large_bucket_is_lost(spark):
    """Chains of edited texts, all in one bucket, whose links hardly ever touch its smallest or largest key."""
    draw = random.Random(11)
    texts, expected = [], {}
    for chain in range(12):
        words = [f"c{chain}w{i}" for i in range(90)]
        keys = range(len(texts), len(texts) + draw.randrange(1, 7))
        for key in keys:
            texts.append((key, " ".join(words)))
            words[draw.randrange(len(words))] = f"edit{key}"
        if len(keys) > 1:
            expected |= dict.fromkeys(keys, keys[0])
    bands = spark.createDataFrame([(key, [1]) for key, _ in texts], "key bigint, bands array<bigint>")
    labels = near_duplicates.link_texts(bands, spark.createDataFrame(texts, "key bigint, text string"))
    assert {r.key: r.label for r in labels.collect()} == expected


def test_texts_that_share_one_long_passage_are_linked_as_by_brute_force(spark):
    """One bucket of 200 texts, most of which only share a passage; some are edited copies of others."""
    draw = random.Random(3)
    passage = [f"shared{i}" for i in range(60)]
    texts: list[str] = []
    for number in range(200):
        if number % 4 == 3:
            words = draw.choice(texts).split()
            for _ in range(draw.randrange(1, 4)):
                words[draw.randrange(len(words))] = f"edit{number}"
        else:
            words = passage + [f"t{number}w{i}" for i in range(draw.randrange(1, 60))]
        texts.append(" ".join(words))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    bands = spark.createDataFrame([(i, [1]) for i in range(len(texts))], "key bigint, bands array<bigint>")
    rows = near_duplicates.link_texts(bands, spark.createDataFrame(list(enumerate(texts)), "key bigint, text string"))
    found = {r.key: r.label for r in rows.collect()}
    assert [found.get(i, i) for i in range(len(texts))] == label


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa

    from portstar.llm.hashing import hash_words

    one, other = " ".join(f"a{i}" for i in range(100)), " ".join(f"a{i}" for i in range(20, 120))
    shingles = hash_words(pa.array([one, other, ""])).shingles(1)
    signature = near_duplicates.signatures(shingles, 4000)
    assert abs((signature[0] == signature[1]).mean() - 80 / 120) < 0.04
    assert not signature[2].any()

    # Eight occurrences weigh 1 + log2(8) = 4 times as much as one.
    weighted = hash_words(pa.array(["x y", " ".join(["x"] * 8 + ["y"])])).shingles(1)
    signature = near_duplicates.signatures(weighted, 4000)
    x_first = (signature[1] == signature[1][0]).mean()
    assert min(abs(x_first - 0.8), abs(x_first - 0.2)) < 0.03


def test_texts_that_repeat_lines_differently_share_a_band():
    """Copies with a line added 300 times: 0.89 alike as sets, 0.55 by weight."""
    import pyarrow as pa

    from portstar.llm.hashing import hash_words

    for number in range(100):
        text = " ".join(f"t{number}w{i}" for i in range(120))
        line = " ".join(f"t{number}line{i}" for i in range(10))
        copy = f"{text} " + " ".join([line] * 300)
        bands, first = near_duplicates.text_bands(hash_words(pa.array([text, "", copy])).shingles(near_duplicates.SHINGLE))
        assert first[1] == first[2] == near_duplicates.BANDS
        assert set(bands[: first[1]]) & set(bands[first[2] :])


def _align(item, passage):
    rows = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            rows[i, j] = max(0, rows[i - 1, j - 1] + (2 if a == b else -1), rows[i - 1, j] - 1, rows[i, j - 1] - 1)
    return rows.max() / (2 * len(item))


def test_alignment_equals_the_textbook_table():
    draw = np.random.default_rng(7)
    items = [draw.integers(1, 6, draw.integers(3, 20)).astype(np.uint64) for _ in range(50)]
    passages = [draw.integers(1, 6, draw.integers(1, 40)).astype(np.uint64) for _ in range(50)]
    scores = decontaminate.alignment_scores(items, passages)
    assert np.allclose(scores, [_align(a, b) for a, b in zip(items, passages, strict=True)])


def test_benchmark_copies_are_found_and_dropped(spark):
    item = "Which of the seven rivers named below flows north through a desert before it meets the sea"
    other = "a plain text about nothing in particular that shares the common words of the language"
    edited = item.lower().replace("named below", "listed here").replace("through a", "past one")
    documents = table(spark, [f"{other} {item}, {other}", f"{edited} {other}", other, None, "", item[:30]])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = decontaminate.find_copies(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontaminate.find_copies(documents, benchmark.where("false")).count() == 0


def test_every_copy_at_the_threshold_is_aligned():
    """Items with words changed, left out and put in, against aligning all pairs."""
    import pyarrow as pa

    draw = np.random.default_rng(11)
    copies = 0
    for _ in range(1500):
        item = [f"i{k}" for k in range(draw.integers(6, 40))]
        edited = []
        for word in item:
            edit = draw.choice(4, p=[0.6, 0.1, 0.05, 0.25])
            edited += [[word], ["changed"], [], ["added", word]][edit]
        text = [f"before{k}" for k in range(draw.integers(0, 90))] + edited + ["after"] * 9
        items = decontaminate.Items.of([1], [" ".join(item)])
        words = decontaminate._words(pa.array([" ".join(text)]))
        if decontaminate.alignment_scores([items.words.hashes], [words.hashes])[0] >= 0.6:
            copies += 1
            batch = pa.RecordBatch.from_pydict({"doc_id": [1], "key": [1], "text": [" ".join(text)]})
            assert sum(found.num_rows for found in decontaminate._align(items, 0.6)(iter([batch])))
    assert copies > 300


def test_long_excerpts_of_an_item_are_found(spark):
    item = " ".join(f"word{i}" for i in range(1000))
    texts = [" ".join(f"word{i}" for i in range(a, b)) for a, b in [(200, 750), (400, 430), (400, 410)]]
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = decontaminate.find_copies(table(spark, [f"some text {t} more text" for t in texts]), benchmark)
    assert {r.doc_id: round(r.score, 3) for r in found.collect()} == {0: 0.55, 1: 0.03}


def test_short_items_are_found_by_exact_match(spark):
    benchmark = spark.createDataFrame([(1, "Quorb Vexil"), (2, "Yes."), (3, "あか しろ"), (4, "ÉTÉ bleu")], "item_id long, text string")
    texts = [
        "some text with quorb vexil, inside", "quorb and then vexil", "yes", "yes it is", "ぢか しろ", "あか しろ", "un été bleu", None, "",
    ]
    found = decontaminate.find_copies(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(0, 1, 1.0), (2, 2, 1.0), (5, 3, 1.0), (6, 4, 1.0)}


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/ b", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (1, None, "same"), (2, "u", "same"), (4, "v", None), (5, "w", "")]
    table_ = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    web_archive.write_archives(table_, f"{scratch}/warc")
    captures = web_archive.read_captures(spark, f"{scratch}/warc", with_payload=True).collect()
    assert len(captures) == 5
    by_id = {int(c.metadata.fields.split()[1]): c for c in captures}
    assert bytes(by_id[3].response.payload).decode() == pages[0][2]
    assert by_id[3].response.digest == base64.b32encode(hashlib.sha1(pages[0][2].encode()).digest()).decode()
    assert by_id[2].response.type == "revisit" and by_id[2].response.refers_to == by_id[1].response.record_id
    assert by_id[5].response.type == "revisit" and by_id[4].response.type == "response"
    assert all(c.request is not None for c in captures)


def test_quality_model_on_held_out_rows(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = quality_model.train(documents, labels.where("doc_id % 5 <> 0"))
    scored = quality_model.score_documents(documents, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in scored)
    assert right / len(scored) > 0.97
    empty = quality_model.score_documents(table(spark, [None, ""]), model).collect()
    assert len(empty) == 2 and empty[0].score == empty[1].score


@pytest.mark.parametrize("operator", [near_duplicates.find_classes, near_duplicates.drop_near_duplicates])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, ["x"]).where("false")).count() == 0
