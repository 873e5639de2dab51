"""Tests for language identification on held-out texts and against reference kernel ridge scores."""

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import queries
from quoteloom.llm.language import fit_language_model, is_recognised, with_language
from quoteloom.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, generate_text, table

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
    ]
    rows += [rows[0]] * 50 + [(None, "no id", "xx"), (90, None, "xx"), (91, "42", "xx")]
    return fit_language_model(
        table(spark, LABELLED_DOC_SCHEMA, [*rows, (92, "no label", None)]),
        60,
        landmarks=24,
    )


def test_training_ignores_rows_without_id_label_or_letters(model):
    assert model.languages == LANGUAGES


def test_classifies_unseen_short_texts(model):
    expected = LANGUAGES * 30
    predictions = model.predict(
        pa.array([generate_text(1000 + n, 6, lang) for n, lang in enumerate(expected)])
    )
    assert predictions.field("lang_pred").to_pylist() == expected
    assert 0.5 <= min(predictions.field("score").to_pylist())


def test_with_language_handles_edge_cases(spark, model):
    long_text = f"{generate_text(1, 2, 'aa')} {generate_text(2, 80_000, 'bb')}"
    texts = [
        None,
        "",
        "12 !!",
        long_text,
        "ни один из этих языков",
        generate_text(3, 20).upper(),
    ]
    docs = documents(
        spark, [*enumerate(texts), (5, texts[5]), (None, texts[5])], "score", "lang"
    )
    predictions_df = with_language(docs, model).withColumn("kept", is_recognised())
    actual = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "kept", "score")
    assert actual[1:4] == [(doc_id, "und", False, 0.0) for doc_id in range(3)]
    assert actual[4][1:3] == ("bb", True) and not actual[5][2]
    assert actual[0][1:] == actual[6][1:] == actual[7][1:] and actual[0][1:3] == (
        "aa",
        True,
    )
    assert collect_sorted_rows(with_language(documents(spark, []), model)) == []


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def compute_kernel(left: list[str], right: list[str]) -> np.ndarray:
        left, right = (
            [
                {f" {t} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 2)}
                for t in side
            ]
            for side in (left, right)
        )
        shared_counts = np.array([[len(a & b - {" "}) for b in right] for a in left])
        return shared_counts / np.sqrt(
            np.outer([len(a) - 1 for a in left], [len(b) - 1 for b in right])
        )

    train_texts = ["tata mo", "momo ta", "ver ein", "ein ach"]
    labels = ["aa", "aa", "bb", "bb"]
    train_df = table(spark, LABELLED_DOC_SCHEMA, zip(range(4), train_texts, labels))
    fitted_model = fit_language_model(train_df, longest_gram=3, ridge=0.5)
    test_texts = ["ta ein", "mota", "ach ta"]
    targets = np.equal.outer(labels, ["aa", "bb"])
    raw_scores = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + np.eye(4) / 2, targets
    )
    expected = raw_scores.max(axis=1) / (raw_scores.clip(0).sum(axis=1) + 0.01)
    assert np.allclose(
        fitted_model.predict(pa.array(test_texts)).field("score"), expected, atol=1e-5
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(table(spark, LABELLED_DOC_SCHEMA, []))
    assert (
        empty_model.predict(pa.array(["text", ""])).to_pylist()
        == [{"lang_pred": "und", "score": 0.0}] * 2
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs = collect_by_id(read_table(spark, sample_dir, "documents"))
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    held_out_ids = [doc_id for doc_id, row in predictions.items() if row["held_out"]]
    assert (
        predictions.keys() == docs.keys() and 0.25 < len(held_out_ids) / len(docs) < 0.4
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
    assert all(
        0.5 <= predictions[doc_id]["score"] <= 1
        for doc_id in held_out_ids
        if docs[doc_id]["n_chars"] > 1000
    )
