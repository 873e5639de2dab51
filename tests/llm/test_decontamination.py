"""Tests for BM25 retrieval and benchmark decontamination, using synthetic benchmark items."""

import math

import numpy as np
import pytest

from quoteloom.llm import queries
from quoteloom.llm.bm25 import BlockMaxIndex, build_postings
from quoteloom.llm.decontamination import (
    to_completion_items,
    drop_contaminated,
    with_leaks,
)
from quoteloom.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [(n, generate_text(100 + n, 30), generate_text(200 + n, 6)) for n in range(20)]
LONG_ITEM = (20, generate_text(300, 400), generate_text(301, 100))
EDGE_CASE_ITEMS = [
    ITEMS[1],
    (21, None, None),
    (22, "", "?"),
    (23, generate_text(302, 12), None),
]


def format_item_text(item: tuple) -> str:
    return f"{item[1]} {item[2]}"


def make_contamination_cases() -> list[tuple[str | None, list[int]]]:
    """Return (text, expected leaked item IDs) pairs."""
    edited_words = format_item_text(ITEMS[4]).split()
    edited_words[15] = "changed"
    return [
        *(
            (
                f"{generate_text(1, n)} {format_item_text(ITEMS[0])} {generate_text(2, 200)}",
                [0],
            )
            for n in range(0, 130, 13)
        ),
        (
            f"{format_item_text(ITEMS[2])}\n{generate_text(3, 50)} {format_item_text(ITEMS[1])}",
            [1, 2],
        ),
        (format_item_text(ITEMS[3]).upper().replace(" ", " - "), [3]),
        (" ".join(edited_words), [4]),
        (ITEMS[5][1], [5]),
        (f"{generate_text(4, 50_000)} {format_item_text(ITEMS[6])}", [6]),
        (f"{generate_text(5, 33)} {format_item_text(LONG_ITEM)}", [20]),
        (EDGE_CASE_ITEMS[-1][1], [23]),
        (" ".join(reversed(format_item_text(ITEMS[7]).split())), []),
        (f"{generate_text(6, 100)} {ITEMS[8][2]}", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    weights = rng.random((70, 60)) * (
        rng.random((70, 60)) < 1 / np.arange(1, 61) ** 0.7
    )
    weights /= weights.sum(axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], threshold)
    term_ids = rng.integers(0, 70, 900)
    starts = np.arange(0, 800, 10)
    stops = starts + np.arange(len(starts))
    scores = np.array(
        [
            weights @ np.isin(range(60), term_ids[start:stop])
            for start, stop in zip(starts, stops)
        ]
    )
    hits = sorted(index.search(term_ids, starts, stops))
    assert hits and [hit[:2] for hit in hits] == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert np.allclose([hit[2] for hit in hits], scores[scores >= threshold])


def test_posting_weights_are_normalized_bm25_scores(spark):
    entries = table(
        spark, "entry int, terms array<string>", [(1, ["a", "a", "b"]), (2, ["b"])]
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    score_a = math.log(2) * 2 / (2 + length_norm)
    score_b = math.log(1.2) / (1 + length_norm)
    weights = [row[2] for row in collect_sorted_rows(build_postings(entries))]
    assert weights == pytest.approx(
        [score_a / (score_a + score_b), score_b / (score_a + score_b), 1]
    )


@pytest.mark.parametrize("words_per_index", [700, 10_000])
def test_detects_injected_items_without_false_positives(spark, words_per_index):
    texts, expected = zip(*make_contamination_cases())
    docs = documents(spark, enumerate(texts), "leaks", "item_id")
    items = table(spark, ITEM_SCHEMA, [*ITEMS, LONG_ITEM, *EDGE_CASE_ITEMS])
    rows_by_id = collect_by_id(with_leaks(docs, items, words_per_index=words_per_index))
    leaks = [rows_by_id[doc_id]["leaks"] for doc_id in range(len(texts))]
    assert (
        tuple([leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks)
        == expected
    )
    assert leaks[0] == [
        {"item_id": 0, "bm25": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0}
    ]
    assert leaks[expected.index([5])][0]["answer_overlap"] == 0
    assert leaks[expected.index([23])][0]["answer_overlap"] is None


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(None, None), (2, "clean"), (2, "clean")]
    docs = documents(
        spark, [(1, format_item_text(ITEMS[0])), *clean_rows], "leaks", "row"
    )
    clean_df = drop_contaminated(docs, table(spark, ITEM_SCHEMA, ITEMS))
    assert collect_sorted_rows(clean_df) == [
        (*row, "leaks", "row") for row in clean_rows
    ]
    assert drop_contaminated(docs, table(spark, ITEM_SCHEMA, [])).count() == 4
    assert (
        drop_contaminated(docs.limit(0), table(spark, ITEM_SCHEMA, ITEMS)).count() == 0
    )


def test_completion_items_use_last_quarter_as_answer(spark):
    benchmark = table(
        spark, "item_id long, text string", [(1, "a b\nc d"), (2, "a"), (3, None)]
    )
    assert collect_sorted_rows(to_completion_items(benchmark)) == [
        (1, "a b c", "d"),
        (2, "a", ""),
        (3, "", ""),
    ]


def test_detects_all_verbatim_leaks_in_sample(spark, sample_dir):
    items = collect_sorted_rows(read_table(spark, sample_dir, "benchmark"))
    rows_by_id = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    verbatim_doc_count = 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        verbatim_item_ids = {
            item_id for item_id, item_text in items if item_text in text
        }
        assert verbatim_item_ids <= set(rows_by_id[doc_id]["item_ids"])
        verbatim_doc_count += bool(verbatim_item_ids)
    assert (
        0
        < verbatim_doc_count
        <= sum(row["contaminated"] for row in rows_by_id.values())
        <= 2 * verbatim_doc_count
    )
