"""Tests for toxicity grading on held-out documents and the underlying ordinal regression model."""

import random

import numpy as np
import pytest

from fenceline.llm.ordinal import fit_ordinal
from fenceline.llm.tables import read_corpus_table, read_toxicity_grades
from fenceline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import make_df, collect_rows

# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: "", 1: "snorg", 2: "blörf", 5: "zxkrat"}


def make_grades_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", grade="int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = list(enumerate(rng.choices(list(INSULTS), [7, 1, 1, 1], k=600)))
    rows = [
        (doc_id, f"{generate_text(rng, 20)} {INSULTS[grade]}{rng.choice('stuvwxyz')}")
        for doc_id, grade in grades
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, -1),
        (10**6, 5),
        (1000, 0),
        *((doc_id, 0) for doc_id, _ in grades[:50]),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, "x") for row in [*rows, *rows[:9], (1000, None), (None, "a")]],
        grade="string",
    )
    return fit_toxicity(docs_df, make_grades_df(spark, grades + edge_case_labels))


@pytest.fixture(scope="module")
def held_out(spark, large_sample_dir):
    docs_df = read_corpus_table(spark, large_sample_dir, "documents")
    labels_df = read_toxicity_grades(spark, large_sample_dir)
    fitted_model = fit_toxicity(docs_df, labels_df.where("doc_id % 3 != 0"))
    test_df = docs_df.join(
        labels_df.where("doc_id % 3 = 0").selectExpr("doc_id", "grade = 1 AS truth"),
        "doc_id",
    )
    return (
        score_toxicity(test_df, fitted_model)
        .select("truth", "toxic", "grade")
        .toPandas()
    )


def test_classifies_and_grades_held_out_documents(held_out):
    assert (held_out.toxic == held_out.truth).mean() >= 0.98
    assert held_out.toxic[~held_out.truth].mean() <= 0.005
    assert set(held_out.grade) == {0, 1, 2, 3}


@pytest.mark.xfail(
    strict=True,
    reason="Recall is 0.92: the sample's 300 toxic examples miss some of its rare insults.",
)
def test_held_out_recall_meets_target(held_out):
    assert held_out.toxic[held_out.truth].mean() >= 0.95


def test_predicts_grades_for_unseen_word_forms(spark, model):
    assert model.grades == tuple(INSULTS)
    docs_df = make_documents_df(
        spark,
        [(grade, f"You {word.upper()}ING thing!") for grade, word in INSULTS.items()],
    )
    for row in score_toxicity(docs_df, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.severity == pytest.approx(row.doc_id, abs=0.5)


def test_toxicity_can_depend_on_distinct_word_count_per_stem(spark):
    def make_text(n):
        return " ".join(
            [
                f"number {n}",
                *(
                    f"snor{suffix}"
                    for suffix in random.Random(n).sample("abcdefghij", n % 3)
                ),
            ]
        )

    train_df = make_documents_df(
        spark, [(n, make_text(n if n < 120 else 3 * n)) for n in range(400)]
    )
    fitted_model = fit_toxicity(
        train_df,
        make_grades_df(spark, [(n, int(n < 120 and n % 3 == 2)) for n in range(400)]),
    )
    docs_df = make_documents_df(
        spark, [(1, "snor"), (2, "snorx snorx"), (3, "snorx snory")]
    )
    assert collect_rows(score_toxicity(docs_df, fitted_model), "toxic") == [
        (False,),
        (False,),
        (True,),
    ]


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(1), 100_000)
    non_toxic_rows = [
        (None, text, "stale", "kept") for text in [*EDGE_CASE_TEXTS, None, long_text]
    ]
    docs_df = make_documents_df(
        spark,
        [*non_toxic_rows, (1, f"{long_text} blörfs", "stale", "kept")],
        toxic="string",
        latent="string",
    )
    assert collect_rows(score_toxicity(docs_df, model), "toxic", "latent") == [
        *[(False, "kept")] * len(non_toxic_rows),
        (True, "kept"),
    ]
    assert collect_rows(drop_toxic(docs_df, model)) == non_toxic_rows
    assert drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0), (3, 0)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = make_documents_df(spark, [(1, "snorg"), (2, "fine"), (3, "good")])
    assert (
        collect_rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, make_grades_df(spark, labels))
            ),
            "toxic",
            "grade",
        )
        == [(False, 0)] * 3
    )


def test_fit_ordinal_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [0.0, 1.0, 2.5]
    thresholds = [0.5, 2.0, 3.0]
    features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(*np.nonzero(features), grades, 3, lasso=0, ridge=0)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )
