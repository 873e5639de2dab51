"""A text quality classifier built from a small set of interpretable rules.

Spark computes statistics over each full text, and a sparse rule ensemble (`rule_fit`) is fitted on
the statistics of a bounded sample of labelled documents. The rules compile to a single column
expression, so scoring needs no Python UDF, model file or shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    split,
    struct,
    xxhash64,
)

from quoteloom.llm.batches import text_or_empty
from quoteloom.llm.rule_fit import (
    Rule,
    evaluate_rule,
    fit_lasso_logistic,
    generate_candidate_rules,
)


@dataclass(frozen=True)
class RuleModel:
    """Models the log-odds of good quality as `intercept` plus the weights of matching `rules`."""

    intercept: float
    rules: dict[Rule, float]

    def sql(self, statistics_col: str = "statistics") -> str:
        """Return Spark SQL that computes the probability of good quality from a statistics struct."""
        terms = [f"{self.intercept!r}D"]
        for rule, weight in self.rules.items():
            terms.append(f"IF({_rule_to_sql(rule, statistics_col)}, {weight!r}D, 0D)")
        return f"1D / (1D + EXP(-({_build_balanced_sum_sql(terms)})))"


def with_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add `statistics`, a struct of numeric features of the full text (all 0 if null or empty)."""
    text = text_or_empty()
    words = col("statistics.words")
    lines = col("statistics.lines")
    char_count = col("statistics.chars")
    vocab_size = size(array_distinct(words))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    tokenized = struct(
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        length(text).alias("chars"),
    )
    statistics = {
        "words": size(words).cast("double"),
        "chars_per_word": safe_divide(char_count, size(words)),
        "words_per_line": safe_divide(size(words), size(lines)),
        "distinct_word_share": safe_divide(vocab_size, size(words)),
        "vocabulary_growth": safe_divide(log1p(vocab_size), log1p(size(words))),
        "distinct_line_share": safe_divide(size(array_distinct(lines)), size(lines)),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), char_count),
        "digit_share": safe_divide(count_matches(r"\p{N}"), char_count),
        "symbol_share": safe_divide(
            count_matches(r"[^\p{L}\s.,\p{M}\p{N}]"), char_count
        ),
        "stops_per_word": safe_divide(count_matches("[.!?]"), size(words)),
        "commas_per_word": safe_divide(count_matches(","), size(words)),
    }
    statistics_struct = struct(
        *(value.alias(name) for name, value in statistics.items())
    )
    # Exploding a single-element array stops the optimizer from recomputing the struct on each use.
    return docs_df.withColumn("statistics", explode(array(tokenized))).withColumn(
        "statistics", explode(array(statistics_struct))
    )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.004,
) -> RuleModel:
    """Fit on at most `max_examples` rows of `labels_df` (`doc_id`, `quality`), sampled by id hash.

    Labels other than 0 and 1, or with no matching document, are ignored. Rows are deduplicated by
    id, and conflicting labels resolve to 0. Unless both classes are present, the model has no
    rules and scores every text with the smoothed positive rate.
    """
    sampled_labels_df = (
        labels_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = with_text_statistics(
        docs_df.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id")
    )
    feature_names = examples_df.schema["statistics"].dataType.names
    examples_df = examples_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    sample = (
        examples_df.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in feature_names}
    labels = sample["label"].to_numpy()
    rules = generate_candidate_rules(features, labels, num_trees, max_depth)
    if not rules:
        return RuleModel(math.log((labels.sum() + 1) / ((~labels).sum() + 1)), {})
    rule_matrix = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    intercept, *weights = fit_lasso_logistic(rule_matrix, labels, l1_penalty).tolist()
    return RuleModel(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def with_quality_score(docs_df: DataFrame, model: RuleModel) -> DataFrame:
    """Add each row's `statistics` and its `score`, the probability of good quality.

    Null text is scored as an empty string. Duplicate rows are kept, existing columns with these
    names are replaced, and empty input returns no rows.
    """
    return with_text_statistics(docs_df).withColumn("score", expr(model.sql()))


def _rule_to_sql(rule: Rule, statistics_col: str) -> str:
    return " AND ".join(
        f"{statistics_col}.{name} {op} {threshold!r}D" for name, op, threshold in rule
    )


def _build_balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum whose expression depth is logarithmic in the number of terms."""
    mid = len(terms) // 2
    return (
        f"({_build_balanced_sum_sql(terms[:mid])} + {_build_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
