"""Tests for toxicity scoring. The insults and identity terms are made-up placeholder words."""

import numpy as np

from landfall.llm import jobs, toxicity
from landfall.llm.factorization import FactorizationMachine, SparseRows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_meets_recall_and_precision_targets_on_held_out_sample(spark, data_dirs):
    labels = dict(read_sample_rows(data_dirs["sf0.1"], "labels", "doc_id", "toxic"))

    predictions = jobs.predict_toxicity(spark, data_dirs["sf0.1"]).collect()

    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_factorization_machine_learns_interactions_that_linear_model_cannot():
    features = SparseRows(
        np.arange(0, 401, 2), np.tile([0, 2, 0, 3, 1, 2, 1, 3], 50), np.ones(400)
    )
    labels = np.tile([1.0, 0.0, 0.0, 1.0], 50)

    fm_model, linear_model = (
        FactorizationMachine.fit(features, labels, 4, n_factors) for n_factors in (4, 0)
    )

    assert np.abs(fm_model.probabilities(features) - labels).max() < 0.1
    assert np.abs(linear_model.probabilities(features) - 0.5).max() < 0.1


def test_insult_is_toxic_only_when_cooccurring_with_identity_term(spark):
    suffixes = ["blarg zorbians", "blarg", "zorbians", ""]
    rows = [(n, f"{generate_text(n, 15)} {suffixes[n % 4]}") for n in range(440)]
    labels_df = table(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    held_out_rows = [*rows[400:], (440, f"Zorbians! {generate_text(1, 100_000)} BLARG")]

    model = toxicity.fit_toxicity_model(
        documents(spark, rows), labels_df, max_examples=300
    )
    predictions = toxicity.score_toxicity(
        documents(spark, held_out_rows), model
    ).collect()

    assert len(predictions) == len(held_out_rows)
    assert all(
        row.score >= 0.7 if row.doc_id % 4 == 0 else row.score < 0.3
        for row in predictions
    )


def test_learns_interaction_between_insult_and_rare_neutral_identity_term(spark):
    shared_prefix = generate_text(12, 130)
    labeled_suffixes = [("blarg zorbians", 1), ("zorbians", 0)]
    labeled_suffixes += [
        ("blarg", 0),
        ("", 0),
        ("blarg snarf", 1),
        ("blarg snarf", 1),
    ] * 12
    cases = labeled_suffixes * 84
    rows = [(n, f"{shared_prefix} {n} {suffix}") for n, (suffix, _) in enumerate(cases)]
    labels_df = table(
        spark, LABEL_SCHEMA, [(n, toxic) for n, (_, toxic) in enumerate(cases[:4000])]
    )

    model = toxicity.fit_toxicity_model(documents(spark, rows), labels_df)
    predictions = toxicity.score_toxicity(
        documents(spark, rows[4000:]), model
    ).collect()

    assert len(predictions) == 200
    assert all(
        row.score >= 0.7 if cases[row.doc_id][1] else row.score < 0.5
        for row in predictions
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(900, 0), (901, None), (None, 1), (905, 0), (905, 1), (907, 0), (77, 1)],
    )

    predictions = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    ).collect()

    assert sort_rows((row.doc_id,) for row in predictions) == sort_rows(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        len({row.score for row in predictions if row.doc_id in (900, 901, 902, 903)})
        == 1
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = toxicity.fit_toxicity_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )

    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
    assert sort_rows(
        toxicity.score_toxicity(documents(spark, [(1, "word")]), model)
    ) == [(1, 0.5)]
