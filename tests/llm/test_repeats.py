"""Tests comparing substring deduplication and maximal repeats with brute-force references."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from quoteloom.llm import queries
from quoteloom.llm.repeats import remove_repeats, find_repeat_groups
from quoteloom.llm.suffix_array import find_maximal_repeats
from tests.builders import collect_sorted_rows, write_parquet_file
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def brute_force_remove_repeats(
    texts: dict[int, str | None], min_length: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            removed_mask[start : start + min_length] |= (
                data[start : start + min_length] in seen
            )
            seen.add(data[start : start + min_length])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": start, "end": end} for start, end in spans],
            "kept": np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        }
    return results


def brute_force_find_repeats(
    texts: list[bytes], copy_counts: list[int], min_length: int
) -> set[tuple]:
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = text[max(start - 1, 0) : start], text[end : end + 1]
                occurrences_by_substring[text[start:end]] += [
                    (text_index, start, *context)
                ] * copy_counts[text_index]

    def is_maximal_on_side(adjacent_bytes: set[bytes]) -> bool:
        return b"" in adjacent_bytes or len(adjacent_bytes) > 1

    return {
        (len(substring), frozenset(occurrence[:2] for occurrence in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and all(
            is_maximal_on_side({occurrence[side] for occurrence in occurrences})
            for side in (2, 3)
        )
    }


@pytest.mark.parametrize("seed", range(20))
def test_find_maximal_repeats_matches_brute_force(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choices(b"ab\0", k=rng.randint(3, 25))) for _ in range(5)]
    copy_counts = rng.choices([1, 1, 3], k=len(texts))
    groups = []
    for batch in find_maximal_repeats(pa.array(texts), np.array(copy_counts), 3):
        for repeat_id in np.unique(batch.repeat):
            mask = batch.repeat == repeat_id
            occurrences = frozenset(zip(batch.text[mask], batch.offset[mask]))
            groups.append((batch.length[mask][0], occurrences))
    assert len(groups) == len(set(groups))
    assert set(groups) == brute_force_find_repeats(texts, copy_counts, 3)


@pytest.mark.parametrize("crowd", [4, 1000])
def test_remove_repeats_matches_brute_force_including_skewed_anchors(spark, crowd):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 200))) for _ in range(40)]
    texts = dict(
        enumerate(
            [*texts, *texts[:3], *EDGE_CASE_TEXTS, "a" * 90, "xyz" * 40], start=-5
        )
    )
    docs = documents(spark, texts.items(), "start", "anchor", "kept")
    assert collect_by_id(remove_repeats(docs, 12, crowd)) == brute_force_remove_repeats(
        texts, 12
    )


def test_digests_match_brute_force_for_duplicates_shared_passages_and_long_texts(
    spark, tmp_path
):
    passage = generate_text(0, 60, "cc")
    min_length_passage = generate_text(1, 40)[:100]
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, seed)}"
        for seed in range(2, 12)
    ]
    texts += [texts[0]] * 10 + [
        f"1{min_length_passage}2",
        f"3{min_length_passage}4",
        f"5{min_length_passage[:99]}6",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(20, 25_000)} {passage}",
        "-" * 50_000,
        "a line that repeats\n" * 300,
    ]
    schema = StructType.fromDDL("doc_id long, text string")
    write_parquet_file(
        tmp_path / "documents.parquet", schema, reversed(list(enumerate(texts)))
    )
    assert collect_sorted_rows(queries.repeat_removal(spark, str(tmp_path))) == [
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["removed"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        )
        for doc_id, row in brute_force_remove_repeats(
            dict(enumerate(texts)), 100
        ).items()
    ]


def test_repeat_group_lists_all_occurrences(spark):
    passage = generate_text(5, 80)
    texts = [
        (7, f"A{passage}B"),
        (3, f"CD{passage}"),
        (9, f"{passage}E{passage}F"),
        (4, "other"),
    ]
    occurrences = [(3, 2), (7, 1), (9, 0), (9, len(passage) + 1)]
    assert collect_sorted_rows(find_repeat_groups(documents(spark, texts))) == [
        (3, 2, len(passage), 4, *occurrence) for occurrence in occurrences
    ]


def test_repeat_containing_more_frequent_passage_forms_single_group(spark):
    passage = generate_text(5, 80)
    outer_repeat = f"{passage}{generate_text(6, 900)}[{passage}]{generate_text(7, 40)}"
    groups = find_repeat_groups(
        documents(spark, [(1, outer_repeat), (2, f"A{outer_repeat}B"), (3, passage)])
    )
    assert collect_sorted_rows(groups.drop("doc_id", "start").distinct()) == [
        (1, 0, len(passage), 5),
        (1, 0, len(outer_repeat), 2),
    ]


@pytest.mark.parametrize("crowd", [4, 1000])
def test_groups_are_maximal_and_omit_only_covered_repeats(spark, crowd):
    rng, min_length = random.Random(8), 7
    phrases = ["".join(rng.choices("abc", k=rng.randint(3, 20))) for _ in range(7)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 7))) for _ in range(12)]
    texts += [*texts[:2], "a" * 30, "ab" * 20]
    occurrences_by_group = defaultdict(list)
    for row in collect_sorted_rows(
        find_repeat_groups(documents(spark, enumerate(texts)), min_length, crowd)
    ):
        occurrences_by_group[row[:4]].append(row[4:])
    assert all(
        (group[:2], group[3]) == (occurrences[0], len(occurrences))
        for group, occurrences in occurrences_by_group.items()
    )
    groups = {
        (group[2], frozenset(occurrences))
        for group, occurrences in occurrences_by_group.items()
    }
    maximal_repeats = brute_force_find_repeats(
        [text.encode() for text in texts], [1] * len(texts), min_length
    )
    assert groups <= maximal_repeats

    def extract_windows(text: str) -> list[str]:
        return [text[i : i + min_length] for i in range(len(text) - min_length + 1)]

    window_counts = Counter(
        window for text in texts for window in extract_windows(text)
    )
    for repeat_length, occurrences in maximal_repeats - groups:
        text_index, start = min(occurrences)
        assert min(
            map(
                window_counts.get,
                extract_windows(texts[text_index][start : start + repeat_length]),
            )
        ) > len(occurrences)


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, "zzzzzz"),
        (None, "uvwxyz"),
        (2, "uvwxyz-abcdef"),
    ]
    actual = collect_sorted_rows(
        remove_repeats(documents(spark, rows), 6), "doc_id", "kept"
    )
    assert actual == [(1, b"abcdef"), (2, b"uvwxyz-")]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, []))) == []
    assert collect_sorted_rows(find_repeat_groups(documents(spark, []))) == []
