import random
import re
from collections import Counter

from factorframe.llm import jobs, jobs_sql
from factorframe.llm.quality_rules import (
    QualityRule,
    check_quality,
    evaluate_quality_rules,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    create_documents_df,
    generate_text,
)
from tests.support.frames import get_plan_nodes

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    find_words = re.compile("[^ \t-\r]+").findall
    words = find_words(text or "")
    lines = [line for line in (text or "").split("\n") if find_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_random_and_long_texts(spark):
    rng, parts = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\v",
        "😀",
        "\xa0",
        "\x85",
        "<#> ",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, generate_text(1, 200_000)),
        (401, "a " * 200_000),
        (402, "a a a a"),
        (403, "x" * 10**6),
    ]
    counts_df = check_quality(create_documents_df(spark, rows)).select(COUNT_COLUMNS)
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )
    assert check_quality(create_documents_df(spark, [])).collect() == []


def test_reports_failed_rule_for_each_violation(spark):
    cases = {
        "": generate_text(1),
        "length": generate_text(1, 49),
        "word_length": generate_text(1) + "x" * 900,
        "symbols": generate_text(1) + "#" * 13,
        "stop_words": generate_text(1).replace(" ", "o "),
        "repeated_lines": generate_text(1) + "\nmenu" * 4,
        "bullet_lines": "\n".join(f"• {generate_text(n, 9)}" for n in range(9)),
        "ellipsis_lines": "\n".join(f"{generate_text(n, 9)}.." for n in range(9)),
    }
    results = (
        check_quality(create_documents_df(spark, enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (rule_name, not rule_name) for rule_name in cases
    ]


def test_custom_rules_have_inclusive_bounds_and_cannot_override_base_rules(spark):
    rows = [
        (1, generate_text(1, 50) + "##"),
        (2, generate_text(1, 50) + "###"),
        (3, generate_text(1, 49)),
        (4, "a b c " * 30),
        (5, None),
    ]
    valid_df = create_documents_df(spark, rows).filter(
        evaluate_quality_rules(
            "text", [QualityRule("few", "n_symbols", at_most=2)]
        ).kept
    )
    assert [row.doc_id for row in valid_df.collect()] == [1]


def test_query_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir):
    nodes = get_plan_nodes(check_quality(jobs.read(spark, corpus_dir, "documents")))
    assert not [
        node for node in nodes if re.match(r"\w*(Exchange|Python|Arrow|Generate)", node)
    ]


def test_job_matches_sql_reference(spark, corpus_dir, corpus):
    assert to_sorted_tuples(jobs.quality_rules(spark, corpus_dir)) == to_sorted_tuples(
        corpus(jobs_sql.QUALITY_RULES)
    )
