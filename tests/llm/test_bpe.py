"""Test tree-based BPE encoding and decoding against the reference tokenizer on unsplit texts."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quoteloom.llm import bpe, queries
from quoteloom.llm.tables import read_table, resolve_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "'ll",
    "it",
    "'",
    " ",
    "  ",
    "\n",
    "e\u0301",
    "\u0323",
    "Σ",
    "12",
    "😀",
]
PATHOLOGICAL_TEXTS = [
    "a" * 3001,
    "ab" * 700 + "a" * 333,
    "x" + " " * 1500 + "y",
    "-" * 999 + "=" * 1000,
    "e" + "\u0301" * 600 + "\u0323 end",
    "\u1100\u1161\u11a8" * 200,
    generate_text(1, 300, "cc"),
    generate_text(2, 300).replace(" ", ""),
    *("".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=500)) for seed in range(4)),
]


def encode_full_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_joined_halves_match_full_encoding_at_any_split(vocabulary):
    codec = bpe.Codec.from_file(resolve_tokenizer_path(vocabulary))
    text = f"{generate_text(3, 60)} it'll <|endoftext|>  {'z' * 300} 2024\n\n{generate_text(4, 60, 'bb')}"
    expected = encode_full_text(
        Tokenizer.from_file(resolve_tokenizer_path(vocabulary)), text
    )
    for split_index in range(0, len(text), 7):
        halves = [text[:split_index], text[split_index:]]
        ids = [
            encoding.values.to_numpy() for encoding in codec.encode(pa.array(halves))
        ]
        assert codec.join(halves, ids)[1].tolist() == expected


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_encode_and_decode_match_tokenizer_with_small_leaves(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    tokenizer = Tokenizer.from_file(path)
    rows = list(enumerate([*PATHOLOGICAL_TEXTS, *EDGE_CASE_TEXTS]))
    rows += [
        rows[0],
        rows[-1],
        (0, PATHOLOGICAL_TEXTS[1]),
        (None, PATHOLOGICAL_TEXTS[6]),
    ]
    encoded = bpe.encode(documents(spark, rows, "ids", "leaf"), path, leaf_chars=150)
    actual = collect_sorted_rows(
        encoded.withColumn("decoded", bpe.decode_tokens(encoded, path))
    )
    expected_ids = [
        (doc_id, encode_full_text(tokenizer, text)) for doc_id, text in rows
    ]
    expected = [
        (*row, tokenizer.decode(row[1], skip_special_tokens=False))
        for row in expected_ids
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decode_skips_null_and_unknown_ids(spark):
    encoded = table(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 49407, 10**6],)]
    )
    decoded = encoded.select(bpe.decode_tokens(encoded, resolve_tokenizer_path()))
    assert collect_sorted_rows(decoded) == [("",), ("",), ("<|endoftext|>",)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(bpe.encode(documents(spark, []), resolve_tokenizer_path()))
        == []
    )


def test_token_digests_match_tokenizer_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = encode_full_text(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected
