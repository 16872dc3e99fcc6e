"""Near-duplicate documents by weighted minimum hashing.

Texts are compared by their shingles of five words.  A signature estimates the
probability Jaccard similarity of two texts, which weighs every shingle by its
share of the text.  For each shingle a Poisson process, seeded by the shingle
alone and faster the more often it occurs, throws marks into the cells of the
signature; every cell keeps the shingle of its earliest mark.  A process stops
as soon as its next mark comes later than the latest mark of all cells, so long
texts need little more than one mark per shingle.

Occurrences weigh by their logarithm, so that one line repeated hundreds of
times does not stand for the whole text.  Links are defined on shingle sets,
though, and two texts with nearly the same set can repeat its lines differently.
Every text therefore has a signature in which all shingles weigh the same, and
one with repeated shingles has the weighted one besides.

Cells are joined into bands.  Texts that agree in a band share a bucket and are
candidates, verified on the exact Jaccard similarity of their shingle sets;
connected texts form one class.  Every text is first compared with the smallest
and the largest key of its bucket only, so the number of pairs grows with the
number of texts even when thousands share a bucket.  That settles a bucket whose
texts are then all in one class.  The texts of all others, such as those that
share one long passage, meet by their rarest shingles instead: two sets can only
reach the similarity if they share one of those, so no link is lost and a
passage that all of them hold makes no pairs.

Equal texts are one text from the start.  They are told apart by a 64-bit hash:
among n texts about n * n / 2**65 pairs are merged by accident.

A text of fewer than five words is one shingle; texts without words, and NULL,
only equal each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm.hashing import Words, chunks, hash_words, mix
from portstar.llm.text import numbered, numbered_name, renamed_back, text_or_empty
from portstar.session import scratch_path

SHINGLE = 5
SIMILARITY = 0.8
#: 26 bands of 5 cells, all shingles weighing the same, find a pair of similarity 0.8
#: in all but 1 of 30,000 cases.
BANDS = 26
ROWS = 5
#: Marks drawn at once while few shingles are left.
MARKS = 1 << 15
#: Keys of 8 bytes are broadcast up to this number (16 MB).
BROADCAST_KEYS = 2_000_000


def _distinct_counts(shingles: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of the different shingles of every text."""
    text = np.repeat(np.arange(len(shingles.first) - 1, dtype=np.uint64), np.diff(shingles.first))
    # Text number above, hash below: one sort brings equal shingles of a text together.
    packed = np.sort((text << np.uint64(44)) | (shingles.hashes >> np.uint64(20)))
    new = np.concatenate([[True], packed[1:] != packed[:-1]]) if len(packed) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    counts = np.diff(np.concatenate([at, [len(packed)]]))
    kept = packed[at]
    return (kept >> np.uint64(44)).astype(np.int64), mix(kept & np.uint64((1 << 44) - 1)), counts


def signatures(shingles: Words, cells: int, weighted: bool = True) -> np.ndarray:
    """Signature of every text: for each cell the shingle whose mark came first, 0 without shingles.

    Unless ``weighted``, a repeated shingle weighs as much as any other.
    """
    texts = len(shingles.first) - 1
    text, element, counts = _distinct_counts(shingles)
    first_mark = np.full(texts * cells, np.inf)
    owner = np.zeros(texts * cells, np.uint64)
    rate = 1 + np.log2(counts) if weighted else np.ones(len(counts))
    time = np.zeros(len(text))
    drawn = 0
    while len(text):
        n = max(1, MARKS // len(text))
        number = np.arange(drawn, drawn + n, dtype=np.uint64)
        random = mix(element[:, None] + number * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        times = time[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
        cell = text[:, None] * cells + (mix(random) % np.uint64(cells)).astype(np.int64)
        flat, when = cell.ravel(), times.ravel()
        np.minimum.at(first_mark, flat, when)
        won = first_mark[flat] == when
        owner[flat[won]] = np.repeat(element, n)[won]
        latest = first_mark.reshape(texts, cells).max(axis=1)
        time = times[:, -1]
        drawn += n
        going = time < latest[text]
        text, element, rate, time = text[going], element[going], rate[going], time[going]
    return owner.reshape(texts, cells)


def _bands(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for every band; the band's number is part of it."""
    cells = signature.reshape(len(signature), bands, rows)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), cells.shape[:2]).copy()
    for row in range(rows):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, row])
    return out.view(np.int64)


def _repeating(shingles: Words) -> tuple[np.ndarray, Words]:
    """Numbers and shingles of the texts that repeat a shingle."""
    text, _, counts = _distinct_counts(shingles)
    lengths = np.diff(shingles.first)
    chosen = np.zeros(len(lengths), bool)
    chosen[text[counts > 1]] = True
    first = np.concatenate([[0], np.cumsum(lengths[chosen])])
    return np.flatnonzero(chosen), Words(shingles.hashes[np.repeat(chosen, lengths)], first)


def text_bands(shingles: Words) -> tuple[np.ndarray, np.ndarray]:
    """Different bands of all texts, text after text, and where each text's bands start."""
    cells = BANDS * ROWS
    plain = _bands(signatures(shingles, cells, weighted=False), BANDS, ROWS)
    some = np.flatnonzero(np.diff(shingles.first) > 0)
    repeating, repeated = _repeating(shingles)
    weighted = _bands(signatures(repeated, cells), BANDS, ROWS)
    further = weighted != plain[repeating]
    text = np.concatenate([np.repeat(some, BANDS), np.repeat(repeating, BANDS)[further.ravel()]])
    bands = np.concatenate([plain[some].ravel(), weighted[further]])
    order = np.argsort(text, kind="stable")
    return bands[order], np.searchsorted(text[order], np.arange(len(shingles.first)))


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            shingles = hash_words(part.column("text")).shingles(SHINGLE)
            bands, offsets = text_bands(shingles)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands))
            yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "bands"])


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            text, element, _ = _distinct_counts(hash_words(part.column("text")).shingles(SHINGLE))
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array((element >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "shingles"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ends(members: DataFrame) -> DataFrame:
    """Smallest and largest key, and number of texts, of every bucket with more than one."""
    return (
        members.groupBy("band")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("size"))
        .where("low < high")
    )


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of keys that share a bucket of which one is the smallest or largest key."""
    return (
        members.join(_ends(members), "band")
        .select("key", F.explode(F.array("low", "high")).alias("other"))
        .where("key <> other")
        .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"))
        .distinct()
    )


def _shingle_sets(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the texts whose key is in ``keys``."""
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return _stored(
        texts.join(keys, "key", "left_semi")
        .mapInArrow(_shingle_batches, "key bigint, shingles array<int>")
        .dropDuplicates(["key"]),
        "shingle-sets",
    )


def _ends_of(pairs: DataFrame) -> DataFrame:
    return _stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "candidate-texts")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets reach ``similarity``."""
    left, right = (
        sets.select(F.col("key").alias(end), F.col("shingles").alias(f"of_{end}")) for end in ("a", "b")
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .where(F.col("shared") >= similarity * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
    )


def _prefixes(sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every text, one row each, with their ``position`` from the rarest.

    A set of n shingles that shares none of its first n - ceil(similarity * n) + 1
    with another one cannot reach the similarity.  Shingles found in one class
    only can join nothing: they come first and are left out.
    """
    rows = sets.join(labels, "key").select(
        "key", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    common = (
        rows.groupBy("shingle")
        .agg(F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high")
        .select("shingle", "texts")
    )
    ranked = (
        rows.join(common, "shingle")
        .groupBy("key", "label", "size")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
        .withColumn("before", F.col("size") - F.size("common"))
    )
    length = F.greatest(_prefix_length(F.col("size"), similarity) - F.col("before"), F.lit(0))
    return ranked.select(
        "key", "label", "size", "before", F.posexplode(F.slice("common", F.lit(1), length)).alias("at", "entry")
    ).select("key", "label", "size", F.col("entry.shingle").alias("shingle"), (F.col("before") + F.col("at")).alias("position"))


def _prefix_length(size: Column, share: float) -> Column:
    # The small term keeps a product that should be whole from being rounded up.
    return (size - F.ceil(size * share - 1e-6) + 1).cast("int")


def _rare_pairs(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts with different labels that can still reach ``similarity`` by a shared rare shingle.

    The smaller set of a pair needs a larger share of its shingles in common,
    hence a shorter prefix.
    """
    part = 2 * similarity / (1 + similarity)
    long = prefixes.alias("long")
    short = prefixes.where(F.col("position") < _prefix_length(F.col("size"), part)).alias("short")
    return (
        long.join(short, "shingle")
        .where("long.label <> short.label")
        .where("long.size > short.size OR (long.size = short.size AND long.key > short.key)")
        .where(F.col("short.size") >= similarity * F.col("long.size") - 1e-6)
        # What the first shared shingle and all later ones can add up to.
        .where(
            F.least(F.expr("long.size - long.position"), F.expr("short.size - short.position"))
            >= part / 2 * (F.col("long.size") + F.col("short.size")) - 1e-6
        )
        .select(F.least("long.key", "short.key").alias("a"), F.greatest("long.key", "short.key").alias("b"))
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """``key`` and ``label`` (the smallest key it is connected with) for every end of ``links`` (``a``, ``b``).

    Every step takes the smallest label among the neighbours, then the label's
    own label, which halves the length of the longest path.
    """
    both = _stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("a"), F.min("b")).alias("label"))
    labels = _stored(labels, "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["key"])
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        lowered = labels.join(near, labels["key"] == near["a"]).select(
            "key", F.col("label").alias("before"), F.least("label", "near").alias("next")
        )
        further = labels.select(F.col("key").alias("next"), F.col("label").alias("further"))
        stepped = _stored(
            lowered.join(further, "next").select(
                "key", F.least("next", "further").alias("label"), "before"
            ),
            "labels",
        )
        labels = stepped.select("key", "label")
        if stepped.where("label < before").isEmpty():
            return labels


def _label_of(keyed: DataFrame, labels: DataFrame, key: str = "key", label: str = "label") -> DataFrame:
    """``keyed`` with the label of its ``key`` column: the key itself while it has no link."""
    known = labels.select(F.col("key").alias(key), F.col("label").alias("_known"))
    return keyed.join(known, key, "left").withColumn(label, F.coalesce("_known", key)).drop("_known")


def _unsettled(members: DataFrame) -> DataFrame:
    """``key`` and ``label`` of all ``members`` (``band``, ``key``, ``label``) of buckets with several labels."""
    several = (
        members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    )
    return members.join(several, "band", "left_semi").select("key", "label").distinct()


def link_texts(
    bands: DataFrame,
    texts: DataFrame,
    similarity: float = SIMILARITY,
    shingle_sets: Callable[[DataFrame, DataFrame], DataFrame] = _shingle_sets,
) -> DataFrame:
    """``key`` and ``label`` of every text linked with another one of its buckets.

    ``bands`` has a ``key`` and its array ``bands``, ``texts`` a ``key`` and
    its ``text``; ``shingle_sets`` picks the sets of some keys from ``texts``.
    """
    members = bands.select("key", F.explode("bands").alias("band"))
    pairs = _stored(_candidates(members), "candidates")
    labels = connected(_verified(pairs, shingle_sets(_ends_of(pairs), texts), similarity))

    # The smallest and the largest key of a bucket have met all others.
    inner = members.join(_ends(members).where("size > 3"), "band").where("key <> low AND key <> high")
    left = _stored(_unsettled(_label_of(inner.select("band", "key"), labels)), "unsettled")
    sets = shingle_sets(left.select("key"), texts)
    pairs = _stored(_rare_pairs(_stored(_prefixes(sets, left, similarity), "prefixes"), similarity), "candidates")
    links = _verified(pairs, sets, similarity)
    links = _label_of(_label_of(links, labels, "a", "label_a"), labels, "b", "label_b")
    # Classes that a link joins take the smallest of their labels.
    joined = connected(links.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    renamed = joined.select(F.col("key").alias("label"), F.col("label").alias("_joined"))
    return _stored(
        labels.join(renamed, "label", "left")
        .select("key", F.coalesce("_joined", "label").alias("label"))
        .union(joined.join(labels, "key", "left_anti").select("key", "label")),
        "labels",
    )


def find_classes(
    documents: DataFrame, similarity: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` of its text, ``class_id``, ``class_size``.

    ``class_id`` is the smallest id of the class, NULL if all its ids are NULL;
    documents without near duplicates are a class of their own.
    """
    body = text_or_empty(F.col(text))
    texts = documents.select(F.xxhash64(body).alias("key"), body.alias("text"))
    bands = _stored(texts.mapInArrow(_band_batches, "key bigint, bands array<bigint>").dropDuplicates(["key"]), "bands")
    labels = link_texts(bands, texts, similarity)

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("key"))
    labelled = _stored(
        rows.join(labels, "key", "left").select("doc_id", "key", F.coalesce("label", "key").alias("label")), "labelled"
    )
    # Stored, so that the join below can split the rows of a very large class.
    classes = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        # The text of the document that stands for the class.
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("class_key"),
    )
    classes = _stored(classes, "classes")
    return labelled.join(classes, "label").select("doc_id", "key", "class_id", "class_size", "class_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``documents`` with one row of every class, that with the smallest id."""
    classes = find_classes(documents, similarity, text, doc_id)
    kept = (
        classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("class_key")))
        .select(F.xxhash64("doc_id", "key").alias("_row"))
        .distinct()
    )
    own_text, own_id = (F.col(numbered_name(documents, name)) for name in (text, doc_id))
    keyed = numbered(documents).withColumn("_row", F.xxhash64(own_id, F.xxhash64(text_or_empty(own_text))))
    return renamed_back(keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]), documents)
