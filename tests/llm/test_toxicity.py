"""Tests for the classifier chain on held-out data. Toxic words in the small corpora are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, create_df, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir
from tunemart.llm.chains import SparseBinaryMatrix, fit_chain, predict_chain
from tunemart.llm.queries import read_table
from tunemart.llm.toxicity import (
    CATEGORY_KEYWORDS,
    ToxicityModel,
    sample_labelled_examples,
    with_keyword_categories,
)


def to_sparse_matrix(matrix):
    return SparseBinaryMatrix.of(*np.nonzero(matrix), *matrix.shape)


def test_downstream_classifier_uses_upstream_predictions():
    """The second category is predicted for feature 9 even though those rows have no label for it."""
    matrix = np.eye(30)[np.arange(900) % 30]
    first_labels = matrix[:, :10].sum(axis=1)
    second_labels = np.where(matrix[:, 9] == 1, np.nan, first_labels)
    folds = np.arange(900) // 300
    classifiers, _ = fit_chain(
        to_sparse_matrix(matrix),
        np.column_stack([first_labels, second_labels]),
        folds,
        l1=0.5,
    )
    predicted = predict_chain(classifiers, to_sparse_matrix(matrix[[9, 20]]))
    assert (
        classifiers[1].weights[9] == 0
        and predicted[0, 1] > 0.9
        and predicted[1, 1] < 0.1
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = (np.arange(60) % 2).astype(float)[:, None]
    features = to_sparse_matrix(np.eye(60))
    classifiers, out_of_fold = fit_chain(features, labels, np.arange(60) // 20, l1=0.05)
    is_positive = labels[:, 0] == 1
    in_sample = predict_chain(classifiers, features)
    assert in_sample[is_positive].min() > in_sample[~is_positive].max() + 0.1
    assert np.allclose(out_of_fold[is_positive], out_of_fold[~is_positive])


def test_held_out_precision_and_recall(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), x) for x in ("documents", "labels")
    )
    examples = sample_labelled_examples(
        docs, labels.filter("doc_id % 4 != 0"), ["toxic"]
    )
    model = ToxicityModel.fit(
        with_keyword_categories(examples), [*CATEGORY_KEYWORDS, "toxic"]
    )
    scored_df = model.score(docs).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    flagged = F.col("p_toxic") >= 0.5
    toxic = F.col("toxic") == 1
    counts = map(F.count_if, (flagged & toxic, flagged, toxic))
    true_positives, n_flagged, n_toxic = scored_df.agg(*counts).first()
    assert true_positives / n_flagged > 0.95 and true_positives / n_toxic > 0.85


def test_detects_unseen_form_of_toxic_stem_in_long_document(spark, rng):
    suffixes = ["s", "ed", "ing", "er", "ish", "y"]
    texts = [
        generate_text(rng, 30) + f" zork{rng.choice(suffixes)}" * (n % 4 == 0)
        for n in range(200)
    ]
    examples = create_df(
        spark, [(x, int("zork" in x)) for x in texts], text="string", rude="int32"
    )
    docs = [
        (1, f"{generate_text(rng, 400_000)} ZORKFUL!"),
        (2, generate_text(rng, 400_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    scores = ToxicityModel.fit(examples, ["rude"]).score(documents(spark, docs))
    expected = [(doc_id, doc_id == 1) for doc_id, _ in docs]
    assert_rows_equal(scores.select("doc_id", F.col("p_rude") > 0.5), expected)


def test_single_word_form_does_not_add_stem_to_vocabulary(spark, rng):
    rows = [
        (f"{generate_text(rng, 30)} {'trash' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(100)
    ]
    model = ToxicityModel.fit(
        create_df(spark, rows, text="string", rude="int32"), ["rude"]
    )
    assert model.vocabulary == ["trash"]


def test_examples_are_capped_and_deduplicated_by_id(spark):
    docs = documents(
        spark, [(1, "you fool"), (1, "you fool"), (2, "a fool's errand"), (3, None)]
    )
    rows = [(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)]
    labels = create_df(spark, rows, doc_id="int64", toxic="int32")
    examples = with_keyword_categories(
        sample_labelled_examples(docs, labels, ["toxic"])
    )
    expected = [("you fool", 1, 1), ("a fool's errand", 0, 0), (None, 1, 0)]
    assert_rows_equal(examples.select("text", "toxic", "insult"), expected)
    assert (
        sample_labelled_examples(docs, labels, ["toxic"], max_examples=2).count() == 2
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        create_df(spark, [], text="string", toxic="int32"), ["toxic"]
    )
    assert (
        model.score(documents(spark, EDGE_CASE_DOCUMENTS))
        .filter("p_toxic < 0.5")
        .count()
        == 10
    )
    assert collect_sorted_rows(model.score(documents(spark, []))) == []
