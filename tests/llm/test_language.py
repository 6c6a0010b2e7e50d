"""Tests for language identification: cross-parsing correctness and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, create_df
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir
from tunemart.llm.cross_parsing import CrossParser, build_suffix_automaton
from tunemart.llm.language import LanguageModel
from tunemart.llm.queries import predicted_languages, read_table

# Synthetic test sentences.
LABELLED_TEXTS = [
    ("en", "The weather is fine today, and the children are playing in the garden."),
    ("de", "Das Wetter ist heute schön, und die Kinder spielen im Garten."),
    ("ru", "Сегодня хорошая погода, и дети играют в саду."),
    (None, "unlabelled"),
    ("xx", "123"),
    ("xx", None),
]


def fit(spark, rows, **options):
    return LanguageModel.fit(
        create_df(spark, rows, lang="string", text="string"), **options
    )


def reference_phrase_count(text, exemplar):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        count, start = count + 1, end
    return count


def test_phrase_counts_match_greedy_substring_search(rng):
    def random_bytes(alphabet, size):
        return bytes(rng.choices(alphabet, k=size))

    exemplars = [
        random_bytes(b"ab", 400),
        random_bytes(b"abc\xff", 60),
        b"a" * 7,
        b"b",
        b"",
    ]
    texts = [
        random_bytes(b"aaabbc\xff", size) for size in (0, 1, 7, 90, 1024, 1025, 30_000)
    ]
    texts += [b"a" * 9000, exemplars[0] * 9]
    parser = CrossParser([build_suffix_automaton(exemplar) for exemplar in exemplars])
    content = np.frombuffer(b"".join(texts), np.uint8)
    end_offsets = np.cumsum([len(x) for x in texts])
    expected = [
        [reference_phrase_count(text, exemplar) for exemplar in exemplars]
        for text in texts
    ]
    assert parser.count_phrases(content, end_offsets).tolist() == expected


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    held_out_df = predicted_languages(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    n_docs, n_correct = labelled_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert n_docs > 100 and n_correct / n_docs > 0.98


def test_classifies_full_text_and_returns_undetermined_without_letters(spark):
    cases = [
        ("THE GARDEN IS FINE", "en"),
        ("ДЕТИ В САДУ", "ru"),
        ("the children " * 2000 + "die Kinder spielen " * 100_000, "de"),
        (None, "und"),
        ("", "und"),
        ("12 € \U0001f600", "und"),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    predictions_df = fit(spark, LABELLED_TEXTS).identify(docs_df)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        enumerate(lang for _, lang in cases),
    )


def test_handles_ties_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    for rows, expected_with_letters in (
        ([("b", "text"), ("a", "text")], ("a", 0.0)),
        ([("a", "text")], ("a", 1.0)),
        ([], ("und", 0.0)),
    ):
        predictions_df = fit(spark, rows).identify(docs_df).select("lang_pred", "score")
        assert_rows_equal(
            predictions_df, [expected_with_letters] * 6 + [("und", 0.0)] * 4
        )


def test_fit_limits_model_size_and_ignores_duplicates_and_row_order(spark):
    rows = [
        (lang, f"{text} {'x' * n}")
        for lang, text in LABELLED_TEXTS[:3]
        for n in range(20)
    ]
    first_model, second_model = (
        fit(spark, sample, passages_per_language=3, model_bytes=300)
        for sample in (rows, rows[::-1] + rows[:1] * 50)
    )
    assert all(map(np.array_equal, first_model.automata, second_model.automata))
    assert sum(len(transitions) for transitions in first_model.automata) <= 3 * 300
    assert collect_sorted_rows(first_model.identify(documents(spark, []))) == []
