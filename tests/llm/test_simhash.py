"""Tests comparing SimHash fingerprints and clusters with brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from quoteloom.llm import queries, simhash
from quoteloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
)
from quoteloom.llm.tables import read_table
from quoteloom.session import checkpointed
from tests.brute_force import find_connected_components
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    matching_pairs = np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    )
    return find_connected_components(fingerprints, ids[matching_pairs].tolist())


def make_synthetic_fingerprints() -> dict[int, int]:
    """Return fingerprints that cover clustering edge cases, keyed by document ID.

    Includes a dense cluster, a transitive chain, pairs at Hamming distances 0 to 5,
    values sharing their low 32 bits, and many exact duplicates.
    """
    rng = random.Random(5)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], 3))
    values = (
        chain
        + [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(200)]
        + [centre] * 250
    )
    for i in range(90):
        values += [base := rng.getrandbits(64), flip_random_bits(base, i % 6)]
    values += [rng.getrandbits(14) << 32 | 77 for _ in range(60)]
    return dict(zip(rng.sample(range(-500, 500), len(values)), values))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bB\x0cC\rd",
        "É\xa0É a b",
        "a b c d",
        "x " * 9,
        generate_text(1, 70_000),
    ]
    actual = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", fingerprint())
    )
    assert [bits % 2**64 for _, bits in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 4096), (3, 24), (4, 4096)])
def test_clusters_match_brute_force(spark, distance, cell_size):
    fingerprints = make_synthetic_fingerprints()
    signed_values = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", zip(fingerprints, signed_values)
    )
    actual = collect_sorted_rows(
        cluster_fingerprints(fingerprints_df, distance, cell_size),
        "doc_id",
        "component_id",
    )
    assert dict(actual) == brute_force_clusters(fingerprints, distance)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(2, 3000)
    other_text = generate_text(3, 50)
    rows = [
        (5, text),
        (4, f"{text.upper()} end"),
        (6, other_text),
        (6, other_text),
        (None, "no id"),
    ]
    docs = documents(spark, [*rows, (8, ""), (7, None)], "fingerprint", "copy", "row")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "copy") == [
        (4, "copy"),
        (6, "copy"),
        (7, "copy"),
    ]


def test_wildcard_variants_are_never_broadcast(spark, capsys):
    segments = table(
        spark, "mask long, value long, holders long", [(15, 2, 1), (15, 3, 4)]
    )
    buckets_df = simhash._build_neighbour_buckets(checkpointed(segments))
    assert collect_sorted_rows(buckets_df, "value", "size") == [(2, 5), (3, 5)]
    buckets_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_corpus_sized_tables_are_never_broadcast(spark, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpointed(df)

    monkeypatch.setattr(simhash, "checkpointed", explain_and_checkpoint)
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", [(1, 0), (2, 7), (3, 7), (4, -1)]
    )
    clusters_df = explain_and_checkpoint(
        cluster_fingerprints(checkpointed(fingerprints_df))
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    assert "Broadcast" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []


def test_clusters_match_brute_force_on_sample(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    component_ids = brute_force_clusters(fingerprints, 3)
    assert len(set(component_ids.values())) < len(component_ids)
    assert collect_sorted_rows(queries.simhash_classes(spark, sample_dir)) == [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
