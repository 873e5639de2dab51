"""Tests for the rule ensemble's components and held-out accuracy. Low-quality text is synthetic."""

import math

import numpy as np
import pytest

from quoteloom.llm import queries
from quoteloom.llm.quality_rules import (
    RuleModel,
    fit_quality_model,
    with_quality_score,
    with_text_statistics,
)
from quoteloom.llm.rule_fit import (
    Condition,
    fit_lasso_logistic,
    generate_candidate_rules,
)
from quoteloom.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_text_statistics(spark):
    docs = documents(spark, [(1, "Ab, ab 1#.\nab\nab"), (2, None), (3, "")])
    rows_by_id = collect_by_id(with_text_statistics(docs))
    assert rows_by_id[1]["statistics"] == {
        "words": 5,
        "chars_per_word": 16 / 5,
        "words_per_line": 5 / 3,
        "distinct_word_share": 3 / 5,
        "vocabulary_growth": pytest.approx(math.log(4, 6)),
        "distinct_line_share": 2 / 3,
        "capital_share": 1 / 16,
        "digit_share": 1 / 16,
        "symbol_share": 1 / 16,
        "stops_per_word": 1 / 5,
        "commas_per_word": 1 / 5,
    }
    assert {
        *rows_by_id[2]["statistics"].values(),
        *rows_by_id[3]["statistics"].values(),
    } == {0}


def test_generates_candidate_rule_from_path_to_each_tree_node():
    a, b = np.repeat([[0, 0], [0, 4], [2, 0], [2, 4]], [30, 90, 30, 90], axis=0).T
    assert generate_candidate_rules(
        {"a": a, "b": b}, (a > 0) & (b > 0), trees=1, depth=3
    ) == [
        (("a", "<=", 1),),
        (("a", ">", 1),),
        (("a", ">", 1), ("b", "<=", 2)),
        (("a", ">", 1), ("b", ">", 2)),
    ]


def test_lasso_converges_and_zeroes_noise_weights():
    rng = np.random.default_rng(7)
    features = rng.random((4000, 30)) < 0.4
    labels = rng.logistic(size=4000) < 2 * features[:, 0] - 3 * features[:, 1] + 0.5
    intercept, *weights = fit_lasso_logistic(features, labels, 0.015)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    residuals = labels - 1 / (1 + np.exp(-intercept - features @ weights))
    gradient = residuals @ features / len(residuals)
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, 0.015, -0.015], abs=1e-4
    )
    assert np.abs(gradient[2:]).max() <= 0.015


def test_scores_documents_without_python_udfs_or_shuffles(spark, capsys):
    has_enough_words = Condition("words", ">", 2.0)
    has_few_capitals = Condition("capital_share", "<=", 0.5)
    model = RuleModel(
        -1.0, {(has_enough_words,): 0.5, (has_enough_words, has_few_capitals): 2.5}
    )
    rows = [
        (None, None),
        (1, "A B CD"),
        (2, "a b c"),
        (2, "a b c"),
        (3, generate_text(1, 80_000)),
    ]
    scored_df = with_quality_score(
        documents(spark, rows, "score", "statistics", "words"), model
    )
    expected = [1 / (1 + math.exp(-logit)) for logit in (-1, -0.5, 2, 2, 2)]
    assert [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert collect_sorted_rows(with_quality_score(documents(spark, []), model)) == []


def test_falls_back_to_smoothed_prior_without_both_classes(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")], "label"
    )
    labels = [(1, 1), (1, 1), (2, 1), (3, None), (3, 7), (None, 0), (9, 0)]
    assert fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels)) == RuleModel(
        math.log(3), {}
    )
    assert fit_quality_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    ) == RuleModel(0.0, {})


def test_held_out_accuracy_on_sample(spark, sample_dir):
    rows_by_id = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert len(rows_by_id) == read_table(spark, sample_dir, "documents").count()
    labels = collect_sorted_rows(
        read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    pairs = [
        (label, rows_by_id[doc_id]["predicted"])
        for doc_id, label in labels
        if rows_by_id[doc_id]["held_out"]
    ]
    y_true, y_pred = np.array(pairs).T
    assert np.mean(y_pred != y_true) <= np.mean(y_true == 0) / 2
    assert y_pred[y_true == 1].mean() >= 0.97
