"""Distributed byte-pair encoding (BPE) and decoding.

Long texts are recursively split in half, ignoring word boundaries, until the chunks are small
enough. The chunks are repartitioned, encoded in parallel and merged pairwise. Tokens near a chunk
boundary may be wrong, so a window around the boundary is re-encoded and doubled until its tokens
exactly match a run of tokens on each side. The window's tokens then replace those in between.

Vocabularies use the `tokenizers` file format. Results match that library's output for the whole
text without added special tokens, truncation or padding.
"""

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    length,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from quoteloom.llm.batches import (
    slice_by_weight,
    common_prefix_length,
    map_texts,
    counts_to_offsets,
    text_or_empty,
    slice_texts,
)
from quoteloom.session import broadcast_value

MAX_CHUNK_CHARS = 1 << 15

_TOKEN_IDS_ARROW_TYPE = pa.list_(pa.int32())
_OUTPUT_TYPES = {"ids": "array<int>", "packed": "binary", "decoded": "string"}
_INITIAL_OVERLAP = 128
# Must exceed the number of tokens a special token or a pre-tokenizer regex lookahead can span.
_MIN_MATCHING_TOKENS = 16
_BYTES_PER_LOOKUP = 1 << 22
_TOKENS_PER_DECODE_BATCH = 1 << 18
_MAX_CACHE_BYTES = 1 << 24
_SPACING_PROBE = " It's  a\tb,\n\n12 3 \u00e9 \u0301x .\r\n'll \x0b\x0cZ "


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    outputs: Sequence[str] = ("ids",),
    leaf_chars: int = MAX_CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each row, returning its `doc_id` (even if null) and the requested `outputs`.

    Available outputs are `ids` (token IDs), `packed` (the IDs as little-endian uint32) and
    `decoded` (the IDs decoded back to text), all computed on the same worker. Null or empty text
    has no tokens, other columns are ignored, and empty input returns no rows. Only texts longer
    than `leaf_chars` are shuffled.
    """
    if leaf_chars < 1 or not set(outputs) <= _OUTPUT_TYPES.keys():
        raise ValueError(
            f"leaf_chars must be positive, and outputs among {list(_OUTPUT_TYPES)}"
        )
    codec = broadcast_value(docs_df.sparkSession, Codec.from_file(tokenizer_path))

    def build_output_batch(doc_id: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        converters = {
            "ids": lambda x: x,
            "packed": _pack_token_ids,
            "decoded": codec.value.decode,
        }
        return pa.record_batch(
            {"doc_id": doc_id} | {name: converters[name](ids) for name in outputs}
        )

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"], _BYTES_PER_LOOKUP):
                yield batch[rows].append_column(
                    "ids", codec.value.encode(batch["text"][rows])
                )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_output_batch(batch["doc_id"], batch["ids"])
            for batch in encode_rows(batches)
        )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = [_split_into_chunks(text, leaf_chars) for text in texts.to_pylist()]
        return pa.array(chunks, pa.list_(pa.string()))

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, chunks in enumerate(batch["leaves"]):
                _, texts, ids = chunks.values.flatten()
                ids = [chunk_ids.values.to_numpy() for chunk_ids in ids]
                _, merged_ids = codec.value.join(texts.to_pylist(), ids)
                ids = pa.ListArray.from_arrays([0, len(merged_ids)], merged_ids)
                result = build_output_batch(batch["doc_id"][row_idx : row_idx + 1], ids)
                yield from [result] * batch["copies"][row_idx].as_py()

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    key_schema = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}"
    output_schema = ", ".join(
        [key_schema, *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    exploded_chunks = posexplode(map_texts(chunk_texts, "array<string>")).alias(
        "leaf", "text"
    )
    encoded_long_df = (
        texts_df.filter(is_long)
        .withColumn("digest", xxhash64("text"))
        .select("doc_id", "digest", exploded_chunks)
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(
            encode_rows,
            f"{key_schema}, digest long, leaf int, text string, ids array<int>",
        )
        .groupBy("doc_id", "digest")
        .agg(
            sort_array(collect_set(struct("leaf", "text", "ids"))).alias("leaves"),
            count_if(col("leaf") == 0).alias("copies"),
        )
        .mapInArrow(merge_chunks, output_schema)
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, output_schema)
        .union(encoded_long_df)
    )


def decode_tokens(encoded_df: DataFrame, tokenizer_path: str) -> Column:
    """Decode the `ids` column to text, including special tokens.

    Null or empty arrays decode to an empty string. Null and out-of-vocabulary IDs are skipped.
    """
    codec = broadcast_value(encoded_df.sparkSession, Codec.from_file(tokenizer_path))

    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = slice_by_weight(
            ids.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_DECODE_BATCH
        )
        return pa.concat_arrays([codec.value.decode(ids[rows]) for rows in slices])

    return arrow_udf(decode_ids, "string")(encoded_df["ids"])


class Codec:
    """Worker-local tokenizer wrapper that encodes and decodes Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        max_id = max(tokenizer.get_vocab().values())
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._agreeing_tokens = max(
            [_MIN_MATCHING_TOKENS, *(len(token.encode()) for token in added_tokens)]
        )
        probe = " ".join([_SPACING_PROBE, *added_tokens])
        per_word_ids = self._encode_each(pa.array(probe.split())).flatten()
        self._ignores_spacing = np.array_equal(per_word_ids, self._encode_one(probe))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_ARROW_TYPE)

    def __reduce__(self) -> tuple:
        return Codec, (self._definition,)

    @classmethod
    def from_file(cls, tokenizer_path: str) -> "Codec":
        """Load a tokenizer from a local file, disabling truncation, padding and BPE dropout."""
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        if config["model"].get("type") != "BPE":
            raise ValueError(f"{tokenizer_path} is not a byte-pair encoding")
        config["model"]["dropout"] = None
        return cls(json.dumps(config | {"truncation": None, "padding": None}))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token IDs per text, deduplicating words first if they tokenize independently."""
        if not self._ignores_spacing:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        in_vocab[in_vocab] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[in_vocab]
        ]
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                offsets, self._tokens.take(flat_ids[in_vocab])
            )
            return pc.binary_join(tokens, " ")
        sequences = [
            row_ids.tolist() for row_ids in np.split(flat_ids[in_vocab], offsets[1:-1])
        ]
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def join(self, texts: list[str], ids: list[np.ndarray]) -> tuple[str, np.ndarray]:
        """Merge consecutive, independently encoded chunks into one text and its token IDs."""
        if len(texts) == 1:
            return texts[0], ids[0]
        middle = len(texts) // 2
        left, left_ids = self.join(texts[:middle], ids[:middle])
        right, right_ids = self.join(texts[middle:], ids[middle:])
        overlap = _INITIAL_OVERLAP
        while True:
            start = _skip_combining_marks(left, len(left) - overlap)
            stop = _skip_combining_marks(right, overlap)
            tail, head = left[start:], right[:stop]
            window_ids, tail_ids, head_ids = map(
                self._encode_one, (tail + head, tail, head)
            )
            # Use the separately encoded tail and head to align the window with each half's tokens.
            prefix_len = common_prefix_length(window_ids, tail_ids)
            suffix_len = common_prefix_length(
                window_ids[prefix_len:][::-1], head_ids[::-1]
            )
            left_match_len = (
                prefix_len
                + common_prefix_length(tail_ids[::-1], left_ids[::-1])
                - len(tail_ids)
            )
            right_match_len = (
                suffix_len + common_prefix_length(head_ids, right_ids) - len(head_ids)
            )
            left_matches = tail == left or left_match_len >= self._agreeing_tokens
            if left_matches and (
                head == right or right_match_len >= self._agreeing_tokens
            ):
                segments = (
                    left_ids[: len(left_ids) - len(tail_ids) + prefix_len],
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right_ids[len(head_ids) - suffix_len :],
                )
                return left + right, np.concatenate(segments)
            overlap *= 2

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _TOKEN_IDS_ARROW_TYPE)]
        for rows in slice_texts(texts):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], _TOKEN_IDS_ARROW_TYPE
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, caching them up to `_MAX_CACHE_BYTES`."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_each(new_words)])
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    byte_offsets = 4 * counts_to_offsets(ids.value_lengths().to_numpy())
    buffers = byte_offsets.astype(np.int32), ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _split_into_chunks(text: str, leaf_chars: int) -> list[str]:
    middle = _skip_combining_marks(text, len(text) // 2)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return _split_into_chunks(text[:middle], leaf_chars) + _split_into_chunks(
        text[middle:], leaf_chars
    )


def _skip_combining_marks(text: str, position: int) -> int:
    """Return the next split position that keeps a character together with its combining marks.

    Unicode normalization reorders an entire run of marks, however long, so runs must not be split.
    """
    position = min(max(position, 0), len(text))
    while 0 < position < len(text):
        if not unicodedata.combining(unicodedata.normalize("NFKD", text[position])[0]):
            break
        position += 1
    return position
