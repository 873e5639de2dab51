"""Queries that run each operator over its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from quoteloom.llm import (
    bpe,
    decontamination,
    language,
    pseudonyms,
    quality_rules,
    url_filter,
)
from quoteloom.llm.chat import format_chats
from quoteloom.llm.neighbours import find_nearest_neighbours
from quoteloom.llm.repeats import remove_repeats
from quoteloom.llm.simhash import cluster_near_duplicates
from quoteloom.llm.tables import read_embeddings, read_table, resolve_tokenizer_path

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_QUALITY = 0.3


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    docs_df = read_table(spark, data_dir, "documents")
    return pseudonyms.pseudonymize(docs_df, pseudonyms.get_session_key(spark)).select(
        "doc_id", "text", size("pii").alias("n_replaced")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = language.fit_language_model(docs_df.filter("NOT held_out"))
    return language.with_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum match scores."""
    items_df = decontamination.to_completion_items(
        read_table(spark, data_dir, "benchmark")
    )
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return decontamination.with_leaks(
        read_table(spark, data_dir, "documents"), items_df
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every vector whose id is divisible by 20."""
    vectors_df = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 20 == 0), k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    return bpe.encode(docs_df, resolve_tokenizer_path(), ("packed", "decoded")).select(
        "doc_id",
        (octet_length("packed") / 4).cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return quality_rules.with_quality_score(
        docs_df, quality_rules.fit_quality_model(docs_df, labels_df)
    ).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, with the matching rule."""
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = url_filter.create_rule_table(spark, URL_RULES)
    verdicts_df = url_filter.with_verdicts(pages_df, rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its turn spans and loss mask."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
