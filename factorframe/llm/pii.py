"""Detect and redact PII, and the terms that could reveal it, using only built-in Spark functions.

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking them is
not enough if a co-occurring word, such as a rare surname, identifies the same entity. Following Sánchez and Batet
(JASIST 2016), a term t *discloses* the fraction ``PMI(e, t) / IC(e)`` of the information in an entity e, where
``IC(e) = -ln p(e)`` and ``PMI(e, t) = ln(p(e | t) / p(e))``. Probabilities are estimated from document frequencies over
the whole corpus, and e and t co-occur when they appear in the same document, at any distance.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.expressions import bind_once, inclusive_scan, to_valid_utf8
from factorframe.plans.joins import lookup_join
from factorframe.plans.workspace import materialize, save_and_measure

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}++"
STEM_CHARS = 3
SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string, substitute: string>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(16, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


class EntityType(NamedTuple):
    """An entity type, with a substring that every match contains (``clue``), a regex and a validator (``accepts``)."""

    name: str
    clue: str
    pattern: str
    accepts: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change what matches. They avoid quadratic backtracking and deep
# recursion on long inputs.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    EntityType("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    EntityType("card", "", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityType("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
ENTITY_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings that determine when a term reveals an entity.

    Attributes:
        threshold: minimum fraction of the entity's information that a term must disclose to be sanitised.
        least_documents: minimum number of documents in which the two must co-occur. A single co-occurrence is not
            evidence of an association.
        count_copies: whether identical texts with different ids count as separate co-occurrences. This errs on the
            side of masking, as every rare word in a duplicated text then appears associated with its entities.
    """

    threshold: float = 0.95
    least_documents: int = 2
    count_copies: bool = True


def _find_match_spans(
    text: Column, kind: str, pattern: str, substitute: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping matches as ``SPANS_SCHEMA``, dropping those whose substitute is null."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = inclusive_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span),
            lambda span: span["substitute"].isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(SPANS_SCHEMA)
        )

    def build_span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(value),
            "end": end,
            "kind": F.lit(kind),
            "value": value,
        }
        return F.struct(
            *(field.alias(name) for name, field in fields.items()),
            substitute(value).alias("substitute"),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def entity_spans(text: Column) -> Column:
    """Return entities as ``SPANS_SCHEMA``, in ``ENTITY_TYPES`` order and then by start. Different types may overlap."""
    empty_spans = F.array().cast(SPANS_SCHEMA)

    def find_spans(entity_type: EntityType) -> Column:
        placeholder = f"[{entity_type.name.upper()}]"
        spans = _find_match_spans(
            text,
            entity_type.name,
            entity_type.pattern,
            lambda value: F.when(entity_type.accepts(value), placeholder),
        )
        return F.when(text.contains(entity_type.clue), spans).otherwise(empty_spans)

    return F.when(
        text.rlike(ENTITY_PREFILTER_PATTERN), F.concat(*map(find_spans, ENTITY_TYPES))
    ).otherwise(empty_spans)


def _with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices by code point. Plain ``substring`` would rescan the text each time."""

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        return slice_text

    return bind_once(F.encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def _replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Substitute ``replace(span, n)`` for the ``n`` characters of each span not covered by an earlier span."""

    def splice(
        slice_text: Callable[[Column, Column], Column],
        sorted_spans: Column,
        max_ends: Column,
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            n_uncovered = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                n_uncovered > 0,
                F.concat(
                    slice_text(prev_end, span["start"]), replace(span, n_uncovered)
                ),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        running_max_ends = inclusive_scan(sorted_spans["end"], F.greatest)
        return bind_once(
            running_max_ends,
            lambda max_ends: _with_slicer(
                text, lambda slice_text: splice(slice_text, sorted_spans, max_ends)
            ),
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            b["end"] - a["end"]
        )

    return F.when(
        F.size(spans) > 0, bind_once(F.array_sort(spans, compare_spans), replace_sorted)
    ).otherwise(text)


def _mask_spans(text: Column, spans: Column) -> Column:
    return _replace_spans(text, spans, lambda _, length: F.repeat(F.lit(" "), length))


def _terms(text: Column) -> Column:
    """Return the distinct lowercased terms in the text."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0),
            lambda term: F.lower(term),
        )
    )


def _hash_entity(span: Column) -> Column:
    normalized = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], normalized)


def _with_document_key(
    documents: DataFrame, disclosure: DisclosureSettings, *extra_cols: Column
) -> DataFrame:
    """Add a key that identifies distinct documents. It distinguishes texts even when ids are null or duplicated."""
    key = (
        F.xxhash64("doc_id", "text") if disclosure.count_copies else F.xxhash64("text")
    )
    return documents.select(
        key.alias("key"), to_valid_utf8("text").alias("text"), *extra_cols
    )


def _find_entity_documents(texts: DataFrame) -> DataFrame:
    """Materialize the rows with entities, adding ``spans``, the ``terms`` outside those spans and a text ``digest``."""
    wrapped_spans = bind_once(
        bind_once(F.col("text"), entity_spans),
        lambda spans: F.when(F.size(spans) > 0, F.array(spans)),
    )
    derived_cols = {
        "terms": _terms(_mask_spans(F.col("text"), F.col("spans"))),
        "digest": F.unhex(F.sha1("text")),
    }
    return materialize(
        texts.withColumn("spans", F.explode(wrapped_spans)).withColumns(derived_cols)
    )


def _compute_document_frequencies(
    texts: DataFrame, entity_docs: DataFrame
) -> DataFrame:
    """Return document frequencies as ``(term, n_term)``, excluding entity spans. The empty term counts all documents.

    Terms are counted on the raw corpus and then adjusted for ``entity_docs``, which avoids running entity detection
    on the whole corpus again.
    """

    def to_deltas(df: DataFrame, terms: Column, delta: int) -> DataFrame:
        return df.select(F.explode(terms).alias("term"), F.lit(delta).alias("change"))

    raw_terms = _terms(F.col("text"))
    deltas = (
        to_deltas(texts, F.array_append(raw_terms, ""), 1)
        .union(to_deltas(entity_docs, F.array_except(raw_terms, "terms"), -1))
        .union(to_deltas(entity_docs, F.array_except("terms", raw_terms), 1))
    )
    return (
        deltas.groupBy("term").agg(F.sum("change").alias("n_term")).filter("n_term > 0")
    )


def _find_recurring_mentions(
    entity_docs: DataFrame, min_documents: int, n_rows: int
) -> DataFrame:
    """Return ``(entity, key, n_entity)`` for entities found in at least ``min_documents`` documents, but not in all.

    Entities with the same document set are revealed by the same terms, so only one representative is kept. Otherwise,
    a duplicated address list would produce the cross product of its addresses and names.
    """
    doc_entities = entity_docs.select(
        "key",
        F.explode(F.array_distinct(F.transform("spans", _hash_entity))).alias("entity"),
    )
    mentions = materialize(
        doc_entities.groupBy("key", "entity").agg(F.count("*").alias("repeats"))
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("repeats").alias("n_entity"),
        F.count("*").alias("n_keys"),
        F.bit_xor("key").alias("key_set"),
    )
    entities = entities.filter(
        (F.col("n_keys") >= min_documents) & (F.col("n_entity") < n_rows)
    )
    representatives = (
        entities.groupBy("key_set", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("key_set")
    )
    return lookup_join(
        mentions.drop("repeats"), materialize(representatives), "entity", "inner"
    )


def find_revealing_terms(
    documents: DataFrame, disclosure: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return ``(key, term, substitute)`` for each term in a document that reveals one of the document's entities.

    A term is generalised to its prefix if the most frequent word with that prefix would stay below the threshold even
    if it co-occurred with every mention of the entity. Otherwise it is redacted. An entity found in every document
    carries no information. Duplicate rows all count towards the probabilities, but only once towards
    ``least_documents``. Texts containing entities and all term counts are written to the shared directory, which must
    be secured like the corpus itself.
    """
    texts = _with_document_key(documents, disclosure)
    return _find_revealing_terms(texts, _find_entity_documents(texts), disclosure)


def _find_revealing_terms(
    texts: DataFrame, entity_docs: DataFrame, disclosure: DisclosureSettings
) -> DataFrame:
    term_counts, corpus_stats = save_and_measure(
        _compute_document_frequencies(texts, entity_docs), size=F.max("n_term")
    )
    n_rows = corpus_stats["size"] or 1
    min_documents = disclosure.least_documents
    information_content = F.log(F.lit(n_rows) / F.col("n_entity"))

    def meets_threshold(joint_count_col: str, term_count_col: str) -> Column:
        pmi = information_content + F.log(
            F.col(joint_count_col) / F.greatest(joint_count_col, term_count_col)
        )
        return pmi >= disclosure.threshold * information_content

    mentions = materialize(_find_recurring_mentions(entity_docs, min_documents, n_rows))

    # A term can safely be pruned if it would stay below the threshold even when co-occurring with every mention. This
    # bound is loosest for a document's most frequent entity, so use that to filter terms before generating pairs.
    could_disclose = meets_threshold("n_entity", "n_term")
    max_entity_counts = materialize(
        mentions.groupBy("key").agg(F.max("n_entity").alias("n_entity"))
    )
    doc_terms = lookup_join(
        entity_docs.select("key", "terms"), max_entity_counts, "key", "inner"
    )
    doc_terms = doc_terms.select("key", "n_entity", F.explode("terms").alias("term"))
    candidates = lookup_join(
        doc_terms, term_counts.filter(F.col("n_term") >= min_documents), "term", "inner"
    ).filter(could_disclose)
    cooccurrences = lookup_join(
        materialize(candidates.drop("n_entity")), mentions, "key", "inner"
    ).filter(could_disclose)
    associations = cooccurrences.groupBy("entity", "term", "n_entity", "n_term").agg(
        F.count("*").alias("n_both"), F.count_distinct("key").alias("n_keys")
    )
    associations = materialize(
        associations.filter(
            (F.col("n_keys") >= min_documents) & meets_threshold("n_both", "n_term")
        )
    )

    stem = F.substring("term", 1, STEM_CHARS)
    stem_counts = term_counts.groupBy(stem.alias("stem")).agg(
        F.max("n_term").alias("n_stem")
    )
    is_safe_stem = (F.col("stem") != F.col("term")) & ~meets_threshold(
        "n_entity", "n_stem"
    )
    substitute = (
        F.when(is_safe_stem, F.concat("stem", F.lit("…")))
        .otherwise("[TERM]")
        .alias("substitute")
    )
    substitutions = lookup_join(
        associations.withColumn("stem", stem), stem_counts, "stem"
    ).select("entity", "term", substitute)
    revealing_terms = lookup_join(
        cooccurrences, materialize(substitutions), ["entity", "term"], "inner"
    )
    return revealing_terms.groupBy("key", "term").agg(
        F.max_by("substitute", F.length("substitute")).alias("substitute")
    )


def _find_term_spans(entity_docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Join words to revealing terms and return ``(digest, term_spans)`` for each distinct text with a match."""
    matched_docs = lookup_join(
        entity_docs.drop("carried"),
        materialize(revealing_terms.select("key").distinct()),
        "key",
        "semi",
    )
    unique_docs = materialize(
        matched_docs.select("digest", "key", "text", "spans").dropDuplicates(["digest"])
    )
    word_spans = bind_once(
        _mask_spans(F.col("text"), F.col("spans")),
        lambda masked: _find_match_spans(masked, "term", TERM_PATTERN, F.lower),
    )
    occurrences = unique_docs.select("key", F.inline(word_spans)).withColumnRenamed(
        "substitute", "term"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "value", "substitute"))
    )
    spans_by_key = (
        occurrences.join(revealing_terms.hint("merge"), ["key", "term"])
        .groupBy("key")
        .agg(sorted_spans.alias("term_spans"))
    )
    return materialize(
        spans_by_key.join(unique_docs.select("key", "digest"), "key").drop("key")
    )


def _with_spans(
    documents: DataFrame, disclosure: DisclosureSettings, passthrough: Column
) -> DataFrame:
    """Return ``(carried, text, spans)`` for every row. Texts without entities are handled without a shuffle."""
    texts = _with_document_key(documents, disclosure, passthrough.alias("carried"))
    empty_spans = F.array().cast(SPANS_SCHEMA)
    entity_docs = _find_entity_documents(texts)
    term_spans = _find_term_spans(
        entity_docs, materialize(_find_revealing_terms(texts, entity_docs, disclosure))
    )
    all_spans = F.concat("spans", F.coalesce("term_spans", empty_spans))
    annotated_docs = lookup_join(entity_docs, term_spans, "digest").withColumn(
        "spans", all_spans
    )
    clean_docs = texts.filter(
        F.size(bind_once(F.col("text"), entity_spans)) == 0
    ).withColumn("spans", empty_spans)
    return annotated_docs.select("carried", "text", "spans").union(
        clean_docs.select("carried", "text", "spans")
    )


def _sanitized_text() -> Column:
    return _replace_spans(
        F.col("text"), F.col("spans"), lambda span, _: span["substitute"]
    )


def find_personal_data(
    documents: DataFrame, disclosure: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return ``(doc_id, spans, sanitized)`` for every row, including duplicates and null ids.

    ``spans`` contains the ``entity_spans``, followed by a span of kind ``term`` for every occurrence of the document's
    revealing terms (see ``find_revealing_terms``). Offsets are in code points, with an exclusive end. ``sanitized`` is
    the text with every span replaced. Among overlapping spans, the earliest takes precedence, then the longest.
    A document without entities has no spans and is unchanged, and null text is treated as empty. Texts are never
    truncated and are searched in roughly linear time. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    annotated_docs = _with_spans(documents, disclosure, F.col("doc_id"))
    return annotated_docs.select(
        F.col("carried").alias("doc_id"), "spans", _sanitized_text().alias("sanitized")
    )


def sanitize(
    documents: DataFrame, disclosure: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Redact ``text`` as in ``find_personal_data``, preserving all other columns. Null text stays null."""
    passthrough = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    sanitized = F.concat("carried.text", _sanitized_text())
    # Rows with entities are materialized with all their columns, and Parquet rejects duplicate column names.
    unique_names = (
        name if name.lower() in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(documents.columns)
    )
    df = _with_spans(documents.toDF(*unique_names), disclosure, passthrough)
    df = df.select(F.col("carried").withField("text", sanitized).alias("row"))
    return df.select("row.*").toDF(*documents.columns)
