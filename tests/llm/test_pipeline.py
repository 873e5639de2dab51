"""Tests for each stage of the corpus pipeline. All texts and PII are synthetic."""

import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from quoteloom.llm.stages import keep_recognised_languages
from quoteloom.llm.tables import TABLE_SCHEMAS, resolve_tokenizer_path
from quoteloom.session import checkpointed
from tests.builders import collect_sorted_rows, write_parquet_file
from tests.llm.corpus import SYLLABLES, collect_by_id, generate_text, table

BENCHMARK_ITEM = generate_text(500, 40)
EMAIL_ADDRESS = "someone@example.org"
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 10)
]
RETAINED_DOCS = [
    *CLEAN_DOCS,
    (30, generate_text(30, 30_000), None),
    (31, f"{generate_text(31, 80)} {EMAIL_ADDRESS}", "aa"),
]
REJECTED_DOCS = [
    (40, None, "aa"),
    (41, "", None),
    (42, "1 2 3", "bb"),
    (43, "совсем другой язык", None),
]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1].upper(), "aa"),
    (51, f"{RETAINED_DOCS[30][1]} tata", "aa"),
]
CONTAMINATED_DOCS = [(60, f"{generate_text(60, 80)} {BENCHMARK_ITEM}", "aa")]


def write_corpus(corpus_dir, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "benchmark"):
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        write_parquet_file(
            corpus_dir / f"{name}.parquet", schema, rows_by_table.get(name, [])
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), benchmark=[(1, BENCHMARK_ITEM), (None, None)]
    )
    rows = [
        *RETAINED_DOCS,
        *REJECTED_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        CLEAN_DOCS[1],
        (None, generate_text(70, 80), "aa"),
    ]
    conflicting_columns = (
        f"'{name}' AS {name}" for name in ("score", "row", "leaks", "pii", "ids")
    )
    stage_dfs = [
        table(spark, TABLE_SCHEMAS["documents"], rows).selectExpr(
            "*", *conflicting_columns
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpointed(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = [set(collect_by_id(docs)) for docs in outputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{40, 41, 42, 43}, {50, 51, None}, {60}, set(), set()]
    assert outputs[-1].count() == len(RETAINED_DOCS)


def test_retained_documents_are_unchanged_except_for_pii(outputs):
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
    before = collect_by_id(outputs[0])
    after = collect_by_id(outputs[-2])
    assert [doc_id for doc_id, row in after.items() if row != before[doc_id]] == [31]
    assert EMAIL_ADDRESS not in after[31]["text"] and after[31]["text"].endswith(
        "@example.org"
    )


def test_tokenizes_pseudonymized_text(outputs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    docs = collect_by_id(outputs[-2])
    for doc_id, row in collect_by_id(outputs[-1]).items():
        token_ids = tokenizer.encode(docs[doc_id]["text"], add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (token_ids, len(token_ids))
        assert row["decoded"] == tokenizer.decode(token_ids, skip_special_tokens=False)


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(spark, TABLE_SCHEMAS["documents"], [(1, "text"), (2, "42"), (3, None)])
    assert collect_sorted_rows(
        keep_recognised_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
