"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised so that a text's self-similarity is 1. A one-vs-rest ridge regression is
fitted for each language in the span of a small set of landmark texts (the Nystrom method). Texts
are scored in batches by multiplying their n-gram presence matrix with the landmarks' presence
matrix and coefficients.

Matching is case-insensitive, and non-letter characters are treated as word separators.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    row_number,
    xxhash64,
)

from quoteloom.llm.batches import (
    flatten_to_lowercase_code_points,
    map_texts,
    sorted_distinct,
    slice_texts,
)
from quoteloom.session import checkpointed, broadcast_value

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_MATMUL = 64
_FITTING_TASKS = 8
# Baseline response of an implicit "unknown" class. Text in an unseen script falls below it for
# every language.
_DOUBT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the per-language weights of every landmark n-gram."""

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its fraction of the total positive response."""
        response = _project_presence_vectors(
            texts, self.longest_gram, self.grams, self.weights
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        response = np.column_stack([response, np.full(len(texts), -np.inf)])
        best_idx = np.where(np.isnan(response[:, 0]), -1, response.argmax(axis=1))
        positive_response = np.fmax(response, 0)
        score = positive_response.max(axis=1) / (positive_response.sum(axis=1) + _DOUBT)
        return pa.StructArray.from_arrays(
            [pa.array(labels[best_idx], pa.string()), score.round(6)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `max_examples` documents.

    Documents are sampled round-robin across languages, ordered by a hash of `doc_id`, and the
    first `landmarks` become the landmarks. Rows with no id, language or letters are ignored, and
    duplicate rows count once. If there are no examples, the model has no languages.
    """
    examples_df = _sample_examples(labelled_df, max_examples)
    languages = sorted(
        row.lang for row in examples_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], longest_gram, np.zeros(0, np.uint32), np.zeros((0, 0)))
    ngrams, presence = _build_landmark_matrix(
        examples_df, max(landmarks, len(languages)), longest_gram
    )
    scale = 1 / np.sqrt(presence.sum(axis=0))
    blocks = (
        block.astype(float)
        for block in np.array_split(presence, len(ngrams) // 8192 + 1)
    )
    landmark_kernel = sum(block.T @ block for block in blocks) * np.outer(scale, scale)
    landmarks_bc = broadcast_value(labelled_df.sparkSession, (ngrams, presence))

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                kernel = (
                    _project_presence_vectors(
                        batch["text"][rows], longest_gram, *landmarks_bc.value
                    )
                    * scale
                )
                targets = np.equal.outer(batch["lang"][rows].to_pylist(), languages)
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums_df = examples_df.repartition(_FITTING_TASKS).mapInArrow(
        accumulate_normal_equations, "total binary"
    )
    total = sum(np.frombuffer(row.total) for row in partial_sums_df.collect()).reshape(
        len(scale), -1
    )
    landmarks_bc.unpersist()
    moments, targets = np.hsplit(total, [len(scale)])
    coefficients = np.linalg.lstsq(
        moments + ridge * landmark_kernel, targets, rcond=1e-10
    )[0]
    weights = np.einsum("gl,lc->gc", presence, scale[:, None] * coefficients)
    return LanguageModel(languages, longest_gram, ngrams, weights)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, predicted from each row's full text only.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically by language. Duplicate rows are kept, existing
    columns with these names are replaced, and empty input returns no rows.
    """
    model_bc = broadcast_value(docs_df.sparkSession, model)
    prediction = map_texts(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def is_recognised(
    min_score: float = 0.5, languages: Collection[str] | None = None
) -> Column:
    """Return whether a `with_language` row has an allowed language and meets `min_score`."""
    predicted_lang = col("lang_pred")
    is_allowed = (
        predicted_lang != UNDETERMINED
        if languages is None
        else predicted_lang.isin(list(languages))
    )
    return is_allowed & (col("score") >= min_score)


def _sample_examples(labelled_df: DataFrame, count: int) -> DataFrame:
    """Return a sample stratified by language, with each row's rank in its language as `turn`.

    Ids are prefiltered by hash, so only slightly more than `count` per language are sorted.
    """
    valid_df = (
        labelled_df.select("doc_id", "lang", "text").filter(has_letter()).dropna()
    )
    ids_df = checkpointed(valid_df.drop("text"))
    lang_counts_df = checkpointed(
        ids_df.groupBy("lang").agg(approx_count_distinct("doc_id").alias("size"))
    )
    sample_key = xxhash64("doc_id", lit("example")) / 2.0**64 + 0.5
    sampled_ids_df = (
        ids_df.join(lang_counts_df, "lang")
        .filter(sample_key * col("size") <= 1.25 * count + 100)
        .distinct()
        .withColumn(
            "turn",
            row_number().over(Window.partitionBy("lang").orderBy(sample_key, "doc_id")),
        )
        .orderBy("turn", "lang")
        .limit(count)
    )
    examples_df = valid_df.join(broadcast(sampled_ids_df), ["doc_id", "lang"])
    return checkpointed(
        examples_df.groupBy("turn", "lang").agg(F.min("text").alias("text"))
    )


def _build_landmark_matrix(
    examples_df: DataFrame, count: int, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-grams and a presence matrix of shape (n-grams, landmarks)."""

    def extract_ngram_lists(texts: pa.Array) -> pa.Array:
        row_idx, ngram_hashes = _extract_distinct_ngrams(texts, longest_gram)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, ngram_hashes.astype(np.int32))

    landmarks_df = examples_df.orderBy("turn", "lang").limit(count)
    ngram_lists = (
        landmarks_df.select(map_texts(extract_ngram_lists, "array<int>"))
        .toArrow()[0]
        .combine_chunks()
    )
    ngrams, row_idx = np.unique(ngram_lists.flatten().to_numpy(), return_inverse=True)
    presence = np.zeros((len(ngrams), len(ngram_lists)), bool)
    presence[row_idx, ngram_lists.value_parent_indices().to_numpy()] = True
    return ngrams, presence


def _extract_distinct_ngrams(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two parallel arrays."""
    code_points, offsets = flatten_to_lowercase_code_points(texts, np.strings.isalpha)
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS, np.diff(offsets)
    )
    code_points = code_points[keep_mask]
    row_bits = row_bits[keep_mask]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(min(longest_gram, len(code_points))):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        start_row_bits = row_bits[: len(hashes)]
        is_valid = start_row_bits == row_bits[shift:] if shift else code_points != 0
        keys.append((start_row_bits | hashes >> (32 - _NGRAM_HASH_BITS))[is_valid])
    keys = sorted_distinct(np.concatenate(keys))
    return keys >> _NGRAM_HASH_BITS, keys & ((1 << _NGRAM_HASH_BITS) - 1)


def _project_presence_vectors(
    texts: pa.Array, longest_gram: int, ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by `matrix` (one row per `ngrams` entry).

    A text with no n-grams cannot be normalised and produces a row of NaN.
    """
    row_idx, ngram_hashes = _extract_distinct_ngrams(texts, longest_gram)
    norms = np.sqrt(np.bincount(row_idx, minlength=len(texts)))
    position_by_hash = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    position_by_hash[ngrams] = np.arange(1, len(ngrams) + 1)
    positions = position_by_hash[ngram_hashes]
    row_idx = row_idx[positions > 0]
    col_idx = positions[positions > 0] - 1
    product = np.zeros((len(texts), matrix.shape[1]))
    for start in range(0, len(texts), _TEXTS_PER_MATMUL):
        block = product[start : start + _TEXTS_PER_MATMUL]
        entries = slice(*np.searchsorted(row_idx, [start, start + len(block)]))
        used_mask = np.bincount(col_idx[entries], minlength=len(ngrams)) > 0
        presence = np.zeros((len(block), used_mask.sum()))
        presence[
            row_idx[entries] - start, (np.cumsum(used_mask) - 1)[col_idx[entries]]
        ] = 1
        block[:] = presence @ matrix[used_mask].astype(float, copy=False)
    return product / np.where(norms > 0, norms, np.nan)[:, None]
