"""Readers for a corpus directory, which holds one Parquet file or directory per table."""

import os

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, widening narrower numeric types."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the `embeddings` table, keeping the stored precision."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
