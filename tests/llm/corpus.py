"""Small test corpora. All languages and texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df

SYLLABLES = {
    "aa": "ta ke ri mo na shi ku ya ho mi".split(),
    "bb": "sch ung ver ein üb ach eit ßen zw ör".split(),
    "cc": "ñol ció lle que ués dad ado ía jo bl".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "123 !!!", "\x00", "é", "😀 日本語 İß", "one two"]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text with two to four syllables per word and a few sentences per line."""
    rng, fragments = random.Random(seed), []
    for _ in range(num_words):
        fragments += rng.choices(SYLLABLES[language], k=rng.randint(2, 4))
        fragments += rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])
    return "".join(fragments).rstrip()


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return make_df(spark, StructType.fromDDL(schema_ddl), rows)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus `extra_cols` filled with their own names."""
    docs = table(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: lit(name) for name in extra_cols})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
