import pytest
import zstandard

from factorframe.llm import jobs
from factorframe.llm.language import (
    PASSAGE_CHARS,
    LanguageSettings,
    fit_dictionaries,
    identify_languages,
)
from factorframe.plans.workspace import small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED = [
    (n, generate_text(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 20)
]
INVALID_ROWS = [
    (50, None, "cc"),
    (51, "123", "cc"),
    (52, generate_text(52), None),
    (None, generate_text(53), "cc"),
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        add_conflicting_columns(
            small_table(spark, LABELLED + LABELLED[:3] + INVALID_ROWS, SCHEMA)
        )
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    lang_by_id = dict(corpus("SELECT doc_id, lang FROM documents"))
    rows = jobs.language_id(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(lang_by_id) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200


def test_prediction_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    mostly_bb = generate_text(60, 2_000) + " " + generate_text(61, 100_000, "bb")
    predictions = collect_by_id(
        identify_languages(
            create_documents_df(spark, [(1, mostly_bb), (2, "漢字" * 9)]), dictionaries
        )
    )
    assert (
        predictions[1].lang_pred,
        predictions[1].lang_accepted,
        predictions[1].rejected,
    ) == ("bb", "bb", False)
    assert (
        predictions[2].lang_pred,
        predictions[2].lang_accepted,
        predictions[2].rejected,
    ) == (next(iter(dictionaries)), "und", True)


def test_predictions_and_scores_match_reference_implementation(spark, dictionaries):
    max_dict_size = max(map(len, dictionaries.values()))
    options = zstandard.ZstdCompressionParameters.from_level(
        7, source_size=2048, dict_size=max_dict_size, min_match=4
    )

    def get_compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        data = text.lower().encode()
        dictionary.precompute_compress(compression_params=options)
        segments = (
            b" " + data[start : start + 2048] + b" " + bytes(48)
            for start in range(0, len(data), 2048)
        )
        return sum(
            len(zstandard.ZstdCompressor(7, dictionary, options).compress(segment))
            for segment in segments
        )

    rows = [
        (
            n,
            f"{generate_text(100 + n, 20 * n).title()} {generate_text(n, 15 * (40 - n), 'bb')}",
        )
        for n in range(41)
    ]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), dictionaries)
    )
    for n, text in rows:
        sizes = {
            lang: get_compressed_size(text, content)
            for lang, content in dictionaries.items()
        }
        best, runner_up = sorted(sizes.values())
        margin = max(runner_up - best - 1, 0) / runner_up
        expected = (
            min(sizes, key=sizes.get),
            margin / (margin + 0.02),
            margin,
            margin < 0.02,
        )
        assert predictions[n][1:5] == pytest.approx(expected)
    assert {row.lang_accepted for row in predictions.values()} == {"aa", "bb", "und"}
    for _, text, lang in LABELLED:
        passages = (
            text[start : start + PASSAGE_CHARS]
            for start in range(0, len(text) - 1, PASSAGE_CHARS)
        )
        assert all(passage.encode() in dictionaries[lang] for passage in passages)


def test_handles_edge_case_rows(spark, dictionaries):
    assert set(dictionaries) == {"aa", "bb"}
    rows = identify_languages(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (905, "12 + 3")]), dictionaries
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (n, 0) for n in (900, 901, 902, 905)
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    settings = LanguageSettings(5, 8, 10)
    labelled_df = small_table(spark, LABELLED, SCHEMA)
    sampled_dictionaries = fit_dictionaries(labelled_df, settings)
    assert sampled_dictionaries == fit_dictionaries(
        labelled_df.repartition(3), settings
    )
    assert len(sampled_dictionaries) == 2 and all(
        len(content.decode()) <= 5 * (PASSAGE_CHARS + 1)
        for content in sampled_dictionaries.values()
    )


def test_empty_tables(spark, dictionaries):
    assert fit_dictionaries(small_table(spark, [], SCHEMA)) == {}
    assert (
        identify_languages(create_documents_df(spark, [(1, "word")]), {})
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(create_documents_df(spark, []), dictionaries).collect() == []
    )
