"""Documents to training tokens: filter, deduplicate, decontaminate, pseudonymize, encode."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import stages
from quoteloom.llm.tables import read_table
from quoteloom.session import checkpointed

STAGES = [
    ("language_id", stages.keep_recognised_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("pii_pseudonyms", stages.replace_personal_data),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
