"""Pipeline stages that turn raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input columns, whatever their names. Texts are never truncated, and empty
input returns no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from quoteloom.llm import bpe, decontamination, language, pseudonyms, simhash
from quoteloom.llm.tables import read_table, resolve_tokenizer_path


def keep_recognised_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop texts not mostly in one of those languages.

    Texts that are null, empty or contain no letters are dropped. A null `lang` or `doc_id` does not
    exclude a row, and duplicate rows are kept or dropped together. If no document has a language
    label, every text that contains a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter())
    predictions = language.with_language(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(language.is_recognised()).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Identical rows are deduplicated, and rows with a
    null id are dropped.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark in `data_dir`.

    Each row, including duplicates, is checked on its text alone. Null and empty texts are kept,
    and all rows are kept if the benchmark is empty.
    """
    items = decontamination.to_completion_items(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, items)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize personal data (PII) using the session's key.

    All rows are kept and text lengths are preserved. Null and empty texts are unchanged.
    """
    return docs.withColumn(
        "text", pseudonyms.pseudonymize_text(pseudonyms.get_session_key(spark))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, their `decoded` text and `n_tokens`.

    A null or empty text has no tokens. Duplicate rows and rows with a null id are kept.
    """
    encoded = bpe.encode(docs, resolve_tokenizer_path(), ("ids", "decoded"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))
