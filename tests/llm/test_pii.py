"""Tests for PII detection and redaction. All addresses, numbers and names in this file are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from factorframe.llm import jobs
from factorframe.llm.pii import (
    DisclosureSettings,
    find_personal_data,
    find_revealing_terms,
    sanitize,
)
from factorframe.plans.workspace import write_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    collect_by_id,
    create_documents_df,
    generate_text,
    shuffle_writes,
)
from tests.support.frames import get_plan_nodes


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_entity_spans(row):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    ]


def test_entities_match_reference_patterns(spark):
    parts = [
        *"ab_@.-+ (1😀\n",
        "a@b.c",
        "1.2",
        "0255.",
        "256.",
        "4111 1111-1111 1111",
        "+1 (555) 010",
        "10.0.0.1",
    ]
    rng = random.Random(0)
    rows = (
        [(n, "".join(rng.choices(parts, k=n % 25))) for n in range(800)]
        + EDGE_CASE_ROWS
        + [(905, "a@b.c_d@e.f")]
    )
    results = find_personal_data(create_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(
        (row.doc_id, get_entity_spans(row)) for row in results
    ) == to_sorted_tuples((n, reference_spans(text)) for n, text in rows)
    assert {kind for row in results for kind, _, _ in get_entity_spans(row)} == set(
        REFERENCE_RULES
    )


def test_long_runs_and_many_spans_avoid_quadratic_time(spark):
    address_list = "".join(f"é{n} u{n}@example.org\n" for n in range(30_000))
    rows = [
        (1, "7" * 10**6 + "@"),
        (2, "1 " * 500_000),
        (3, "a@b" + ".c" * 200_000),
        (4, address_list),
    ]
    results = collect_by_id(find_personal_data(create_documents_df(spark, rows)))
    assert [len(results[n].spans) for n in (1, 2, 3)] == [0, 0, 1] and get_entity_spans(
        results[4]
    ) == reference_spans(address_list)
    assert results[4].sanitized == re.sub(r"u\S+", "[EMAIL]", address_list)


def test_revealing_terms_are_generalized_or_redacted(spark, large_table_plans):
    common_prefix = "please write to the office at"
    rows = [
        (n, f"{common_prefix} home. {generate_text(n, 20)} hallway") for n in range(60)
    ]
    rows += [
        (
            100 + n,
            f"{common_prefix} Hallorann Zyx jo@example.org{' ' * 99}😀 ZYX Faraway",
        )
        for n in range(3)
    ]
    rows += [(110, f"{common_prefix} Onlyonce 10.0.0.1")]
    results = collect_by_id(find_personal_data(create_documents_df(spark, rows)))
    assert (
        results[100].sanitized
        == f"{common_prefix} hal… [TERM] [EMAIL]{' ' * 99}😀 [TERM] [TERM]"
    )
    terms = [dict(rows)[100][span.start : span.end] for span in results[100].spans[1:]]
    assert terms == ["Hallorann", "Zyx", "ZYX", "Faraway"]
    assert results[110].sanitized == f"{common_prefix} Onlyonce [IP]"
    assert all(
        results[n].sanitized == text and not results[n].spans for n, text in rows[:60]
    )


@pytest.mark.parametrize("n_near", [9, 5, 0])
def test_term_is_redacted_regardless_of_distance_from_entity(spark, n_near):
    filler = generate_text(0, 500)
    rows = [(n, filler) for n in range(60)]
    rows += [(100 + n, f"Zyx jo@example.org {filler}") for n in range(n_near)]
    rows += [(100 + n, f"Zyx {filler} jo@example.org") for n in range(n_near, 10)]
    expected = [
        (n, text.replace("Zyx", "[TERM]").replace("jo@example.org", "[EMAIL]"))
        for n, text in rows
    ]
    assert to_sorted_tuples(
        sanitize(create_documents_df(spark, rows)).select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_duplicate_rows_and_words_inside_entities_do_not_weaken_association(spark):
    rows = [(n, generate_text(n, 20)) for n in range(60)] + [(100, "zyx@example.org")]
    rows += [
        (101, "Zyx zyx@example.org"),
        (102, "Zyx zyx@example.org"),
        (103, "Onlyonce 10.0.0.1"),
    ] * 2
    results = collect_by_id(find_personal_data(create_documents_df(spark, rows)))
    assert [results[n].sanitized for n in (100, 101, 103)] == [
        "[EMAIL]",
        "[TERM] [EMAIL]",
        "Onlyonce [IP]",
    ]


@pytest.mark.parametrize(
    "disclosure",
    [DisclosureSettings(), DisclosureSettings(threshold=0.6, least_documents=3)],
)
def test_revealing_terms_match_brute_force_pmi(spark, large_table_plans, disclosure):
    rng, documents = random.Random(0), []
    for _ in range(300):
        people = {int(80 * rng.random() ** 3) for _ in range(rng.randrange(3))}
        words = {f"w{int(400 * rng.random() ** 3)}" for _ in range(30)}
        names = {f"name{person}" for person in people if rng.random() < 0.7}
        documents.append(
            (
                {
                    f"{mailbox}{person}@example.org"
                    for person in people
                    for mailbox in "ab"
                },
                words | names,
            )
        )
    doc_freq = Counter(item for emails, terms in documents for item in emails | terms)
    cooccurrences = Counter(
        (email, term)
        for emails, terms in documents
        for email in emails
        for term in terms
    )

    def is_revealing(email, term):
        self_information = math.log(len(documents) / doc_freq[email])
        pair_count = cooccurrences[email, term]
        pmi = self_information + math.log(pair_count / doc_freq[term])
        return (
            pair_count >= disclosure.least_documents
            and pmi >= disclosure.threshold * self_information
        )

    rows = [
        (n, " ".join(sorted(emails) + sorted(terms)))
        for n, (emails, terms) in enumerate(documents)
    ]
    expected = {
        (n, t)
        for n, (emails, terms) in enumerate(documents)
        for e in emails
        for t in terms
        if is_revealing(e, t)
    }
    results = find_personal_data(create_documents_df(spark, rows), disclosure).collect()
    assert (
        expected
        and {
            (row.doc_id, s.value)
            for row in results
            for s in row.spans
            if s.kind == "term"
        }
        == expected
    )


def test_duplicated_address_list_is_redacted_without_entity_term_cross_join(spark):
    address_list = "".join(f"name{n} u{n}@example.org\n" for n in range(20_000))
    documents_df = create_documents_df(
        spark, [(1, address_list), (2, f"{address_list} again"), (3, generate_text(0))]
    )
    assert find_revealing_terms(documents_df).count() == 2 * 20_000
    assert (
        collect_by_id(sanitize(documents_df))[2].text
        == "[TERM] [EMAIL]\n" * 20_000 + " again"
    )


def test_text_without_entities_is_not_shuffled(spark, large_table_plans, tmp_path):
    def measure_shuffle_bytes(n_words):
        rng = random.Random(0)
        words = generate_text(0, 200).split()
        rows = [(n, " ".join(rng.choices(words, k=n_words))) for n in range(100)]
        rows += [(100 + n, f"Zyx jo@example.org {n}") for n in range(3)]
        documents_df = write_table(
            create_documents_df(spark, rows), str(tmp_path / str(n_words))
        )
        with shuffle_writes(spark) as shuffle_metrics:
            assert (
                sanitize(documents_df).where("text LIKE '[TERM] [EMAIL]%'").count() == 3
            )
        return shuffle_metrics["bytes"]

    assert 0 < measure_shuffle_bytes(20_000) < 1.1 * measure_shuffle_bytes(2_000)


def test_duplicate_texts_can_count_as_one_cooccurrence(spark):
    rows = [(n, generate_text(n, 20)) for n in range(60)] + [
        (100 + n, "Rare 10.0.0.1") for n in range(3)
    ]
    rows += [
        (110, "Zyx jo@example.org"),
        (111, "jo@example.org Zyx"),
        (112, "jo@example.org Zyx"),
    ]
    results = collect_by_id(
        sanitize(
            create_documents_df(spark, rows), DisclosureSettings(count_copies=False)
        )
    )
    assert [results[n].text for n in (100, 110, 112)] == [
        "Rare [IP]",
        "[TERM] [EMAIL]",
        "[EMAIL] [TERM]",
    ]


def test_entity_in_every_document_has_no_revealing_terms(spark):
    sanitized_df = sanitize(
        create_documents_df(
            spark, [(n, "Ask Zyx at help@example.org") for n in range(30)]
        )
    )
    assert {row.text for row in sanitized_df.collect()} == {"Ask Zyx at [EMAIL]"}


def test_sanitize_preserves_rows_and_schema_and_merges_overlapping_spans(spark):
    documents_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "\ufeffa 10.0.0.1@example.org\ufeff, +1 10.20.30.40 5!")],
    )
    documents_df = documents_df.selectExpr("*", "1 AS twice", "'two' AS twice")
    sanitized_df = sanitize(documents_df)
    assert (
        sanitized_df.dtypes == documents_df.dtypes
        and sanitized_df.where("spans != 'clash' OR key != 'clash'").isEmpty()
    )
    assert to_sorted_tuples(sanitized_df.select("doc_id", "text")) == to_sorted_tuples(
        [*EDGE_CASE_ROWS, (1, "\ufeffa [EMAIL]\ufeff, [PHONE]!")]
    )
    assert not [
        node
        for node in get_plan_nodes(sanitized_df)
        if re.match(r"\w*(Python|Arrow|Pandas)", node)
    ]
    assert sanitize(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_patterns(spark, corpus_dir, texts):
    results = collect_by_id(jobs.personal_data(spark, corpus_dir))
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        spans = reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert re.fullmatch(rf"{serialized_spans}(,term:\d+:\d+)*", row.spans)
