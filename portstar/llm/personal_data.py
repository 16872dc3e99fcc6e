"""Personal data: formatted identifiers, and terms that give them away.

*Identifiers* (e-mail addresses, IP addresses, card and phone numbers) follow
from patterns with checks on the digits.

*Disclosing terms* follow from the corpus.  A term is said to disclose an
identifier when seeing it is nearly as informative as seeing the identifier
itself: with probabilities counted over all documents, the pointwise mutual
information of the two reaches a share (``disclosure``) of the identifier's own
information content.  A name found only in documents with one address does, a
common word does not.  One document proves nothing, since all its rare words
are unique to it, so a pair counts from ``min_contexts`` different documents
on; near duplicates count once.

Only identifiers that recur in different documents can have such terms, so only
the documents that hold one are searched.  Their terms are shuffled keyed by
identifier and term together, so that an identifier found in a third of all
documents is spread over many tasks.

NULL texts count as empty; documents without identifiers never change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm import near_duplicates
from portstar.llm.text import (
    find_spans,
    let,
    numbered,
    numbered_name,
    renamed_back,
    replace_matches,
    text_or_empty,
    words,
)
from portstar.session import scratch_path

DISCLOSURE = 0.9
MIN_CONTEXTS = 3
TERM = r"\p{L}[\p{L}\p{N}]{2,}+"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    doubled = F.lit("0246813579")

    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, F.substring(doubled, digit + 1, F.lit(1)).cast("int")).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & F.when(F.length(digits) <= 19, passes_luhn(digits)).otherwise(False)


def _always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Identifier:
    """A kind of identifier: its pattern, its check and a sign that a text may hold one."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column]
    sign: str


#: Possessive quantifiers and the looks behind keep long runs of letters or
#: digits linear; they accept what the plain patterns accept.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always,
        "@",
    ),
    Identifier(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
        ".",
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card, ""),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(8, 15),
        "+",
    ),
)

#: Numbers in their usual grouping, which a longer run of digits can hide.
GROUPED = (
    Identifier("card", r"[0-9](?<![0-9]{2})(?:[0-9]{15}|[0-9]{3}(?:[\x20-][0-9]{4}){3})(?![0-9])", _is_card, ""),
    Identifier(
        "phone",
        r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
        lambda v: F.length(_digits(v)).between(8, 15),
        "+",
    ),
)


def _spans(text: Column, identifier: Identifier) -> Column:
    spans = find_spans(text, identifier.kind, identifier.pattern, identifier.keep)
    if not identifier.sign:
        return spans
    return F.when(F.contains(text, F.lit(identifier.sign)), spans).otherwise(F.array()).cast(SPANS)


def identifier_spans(text: Column) -> Column:
    """Spans of all identifiers, by kind as listed, then by start."""
    return F.concat(*[_spans(text, identifier) for identifier in IDENTIFIERS])


def grouped_spans(text: Column, base: Column) -> Column:
    """Numbers in usual grouping that no span of ``base`` touches."""
    found = F.concat(*[_spans(text, identifier) for identifier in GROUPED])
    return F.filter(
        found, lambda g: ~F.exists(base, lambda b: (b["start"] < g["end"]) & (g["start"] < b["end"]))
    )


def _keyed(documents: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``documents`` with the key and the text that the steps below share.

    Rows that repeat an id are told apart by their text; equal rows have equal findings.
    """
    body = text_or_empty(F.col(text))
    return documents.select("*", F.col(doc_id).alias("_id"), F.xxhash64(body).alias("_hash"), body.alias("_text"))


def _terms(text: Column) -> Column:
    """The different terms of a text in lower case, without those inside e-mail addresses."""
    address = IDENTIFIERS[0]
    outside = F.when(F.contains(text, F.lit(address.sign)), F.regexp_replace(text, address.pattern, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(TERM), F.lit(0)))


def _recurring(holders: DataFrame, min_contexts: int) -> DataFrame:
    """The different texts that share an identifier with ``min_contexts`` texts or more.

    ``holders`` are the documents with identifiers.  Columns ``_hash``,
    ``copies`` (documents with this text), ``class_id`` of near duplicates,
    ``entities`` and ``terms``.
    """
    texts = _stored(
        holders.groupBy("_hash").agg(
            F.count("*").alias("copies"), F.first("_text").alias("_text"), F.first("entities").alias("entities")
        ),
        "identifier-texts",
    )
    held = texts.select("_hash", F.explode("entities").alias("entity"))
    often = held.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_contexts)
    shared = held.join(often, "entity", "left_semi").groupBy("_hash").agg(F.collect_list("entity").alias("entities"))
    chosen = _stored(texts.drop("entities").join(shared, "_hash"), "recurring-identifiers")
    classes = _near_copies(chosen.select(F.col("_hash").alias("key"), "_text")).withColumnRenamed("key", "_hash")
    return chosen.join(classes, "_hash", "left").select(
        "_hash", "copies", F.coalesce("label", "_hash").alias("class_id"), "entities", _terms(F.col("_text")).alias("terms")
    )


def _near_copies(texts: DataFrame) -> DataFrame:
    """``key`` and ``label`` (equal for near copies) of every text that has one; ``texts`` hold ``key`` and ``_text``.

    Signatures and shingles come from Spark's own functions.  The smallest
    hash of the shingles under one seed fills one cell of a text's signature.
    """
    shingled = _stored(texts.select("key", _shingles(F.col("_text")).alias("shingles")), "identifier-shingles")
    bands, rows = near_duplicates.BANDS, near_duplicates.ROWS
    cells = [F.min(F.xxhash64("shingle", F.lit(i))).alias(f"cell_{i}") for i in range(bands * rows)]
    signed = shingled.select("key", F.explode("shingles").alias("shingle")).groupBy("key").agg(*cells)
    banded = [F.xxhash64(F.lit(b), *[f"cell_{b * rows + r}" for r in range(rows)]) for b in range(bands)]
    return near_duplicates.link_texts(
        _stored(signed.select("key", F.array(*banded).alias("bands")), "identifier-bands"),
        shingled,
        shingle_sets=lambda keys, sets: sets.join(keys, "key", "left_semi"),
    )


def _shingles(text: Column) -> Column:
    """Hashes of the different runs of five words; a shorter text is one run, an empty one none."""
    n = near_duplicates.SHINGLE

    def runs(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - n + 1, F.lit(1)))
        return F.when(F.size(parts) > 0, F.array_distinct(F.transform(starts, lambda i: F.hash(F.slice(parts, i, n)))))

    return F.coalesce(let(words(text, r"[ \t-\r]+"), runs), F.array().cast("array<int>"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that its size is known to the planner."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def disclosing_terms(
    documents: DataFrame,
    disclosure: float = DISCLOSURE,
    min_contexts: int = MIN_CONTEXTS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Terms that disclose an identifier, per document that holds it.

    Columns ``_id``, ``_hash`` (of the text) and ``_terms``.
    """
    keyed = _keyed(documents.select(doc_id, text), text, doc_id).select("_id", "_hash", "_text")
    values = F.transform(identifier_spans(F.col("_text")), lambda span: F.xxhash64(span["value"]))
    holders = _stored(
        keyed.withColumn("entities", F.array_distinct(values)).where(F.size("entities") > 0), "identifier-documents"
    )
    near = _stored(_recurring(holders, min_contexts), "identifier-terms")
    documents_in_all = F.lit(documents.count())
    information = F.log(documents_in_all / F.col("n_entity"))

    def discloses(n_term: str) -> Column:
        mutual = F.log(documents_in_all * F.col("n_both") / (F.col("n_entity") * F.col(n_term)))
        return (information > 0) & (mutual >= disclosure * information)

    by_entity = near.select("copies", "class_id", "terms", F.explode("entities").alias("entity"))
    entities = by_entity.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    # A term is at least as frequent as it is beside identifiers.  That bound
    # already rules out the common words, before the corpus is searched for the rest.
    near_any = near.select("copies", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("copies").alias("n_near"))
    pairs = _stored(
        by_entity.select("copies", "class_id", "entity", F.explode("terms").alias("term"))
        .groupBy("entity", "term", "class_id")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("contexts"), F.sum("copies").alias("n_both"))
        .where(F.col("contexts") >= min_contexts)
        .join(entities, "entity")
        .join(near_any, "term")
        .where(discloses("n_near")),
        "disclosing-pairs",
    )
    term_counts = (
        keyed.select(F.explode(_terms(F.col("_text"))).alias("term"))
        .join(pairs.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    revealing = pairs.join(term_counts, "term").where(discloses("n_term")).select("entity", "term")
    return _stored(
        holders.select("_id", "_hash", F.explode("entities").alias("entity"))
        .join(revealing, "entity")
        .groupBy("_id", "_hash")
        .agg(F.collect_set("term").alias("_terms")),
        "disclosing-terms",
    )


def _with_terms(
    documents: DataFrame, disclosure: float, min_contexts: int, text: str, doc_id: str
) -> DataFrame:
    terms = disclosing_terms(documents, disclosure, min_contexts, text, doc_id).select(
        F.col("_id").alias("_term_id"), F.col("_hash").alias("_term_hash"), "_terms"
    )
    keyed = _keyed(documents, text, doc_id)
    same = keyed["_id"].eqNullSafe(terms["_term_id"]) & (keyed["_hash"] == terms["_term_hash"])
    return keyed.join(terms, same, "left")


def find_personal_data(
    documents: DataFrame,
    disclosure: float = DISCLOSURE,
    min_contexts: int = MIN_CONTEXTS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Spans of personal data, one row per input row.

    ``identifiers`` holds the spans of the four patterns; ``spans`` adds grouped
    numbers inside longer runs of digits and disclosing terms, in that order.
    """
    body = F.col("_text")
    terms = F.when(
        F.col("_terms").isNotNull(),
        find_spans(body, "term", TERM, lambda value: F.array_contains(F.col("_terms"), F.lower(value))),
    ).otherwise(F.array())
    return (
        _with_terms(documents.select(doc_id, text), disclosure, min_contexts, text, doc_id)
        .select(F.col("_id").alias("doc_id"), "_text", "_terms", identifier_spans(body).alias("identifiers"))
        .select(
            "doc_id",
            "identifiers",
            F.concat(
                "identifiers", let(F.col("identifiers"), lambda base: grouped_spans(body, base)), terms.cast(SPANS)
            ).alias("spans"),
        )
    )


def _replacement(identifier: Identifier) -> Callable[[Column], Column]:
    """The step that replaces one kind of identifier in a text by its name."""

    def step(value: Column) -> Column:
        replaced = replace_matches(value, identifier.pattern, identifier.keep, f"[{identifier.kind.upper()}]")
        return F.when(F.contains(value, F.lit(identifier.sign)), replaced).otherwise(value)

    return step


def _generalised(value: Column) -> Column:
    """``value`` with disclosing terms replaced; the labels of identifiers stay as they are."""
    labels = "|".join(sorted({identifier.kind.upper() for identifier in IDENTIFIERS}))
    return replace_matches(
        value,
        rf"\[(?:{labels})\]|{TERM}",
        lambda match: F.array_contains(F.col("_terms"), F.lower(match)),
        "[TERM]",
    )


def sanitise(
    documents: DataFrame,
    disclosure: float = DISCLOSURE,
    min_contexts: int = MIN_CONTEXTS,
    text: str = "text",
    doc_id: str = "doc_id",
    first: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``documents`` with identifiers replaced by their kind and disclosing terms generalised.

    Same rows and columns; NULL texts stay NULL.  ``first`` changes each text before anything is replaced, for
    example to remove secrets, whose digits could otherwise be taken for a card number and be left in part.
    """
    carried = numbered(documents)
    own_text, own_id = numbered_name(documents, text), numbered_name(documents, doc_id)
    joined = _with_terms(carried, disclosure, min_contexts, own_text, own_id)
    # Identifiers go first: a term inside an address would break the pattern that finds it.
    cleaned = F.col("_text") if first is None else first(F.col("_text"))
    for identifier in (*IDENTIFIERS, *GROUPED):
        cleaned = let(cleaned, _replacement(identifier))
    cleaned = F.when(F.col("_terms").isNotNull(), let(cleaned, _generalised)).otherwise(cleaned)
    return renamed_back(joined.withColumn(own_text, F.when(F.col(own_text).isNotNull(), cleaned)), documents)
