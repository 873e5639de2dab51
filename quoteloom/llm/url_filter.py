"""Apply host and path allow/block rules to URLs using a hash-prefix join.

A rule matches its host and all subdomains when the URL's path starts with the rule's path. Each
URL is expanded into lookup keys that combine a host suffix with a path prefix. The keys are
equi-joined to the rules on the leading bytes of their SHA-256 digest. The few candidate matches
are verified against the full digest, and the rule with the highest precedence is applied.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from quoteloom.operators.totals import aggregate_for_skew_join

# Rule limits: the maximum domain name length, and the path length browsers commonly accept.
MAX_HOST_CHARS = 253
MAX_PATH_CHARS = 2048
VERDICTS = ("allow", "block")

_BROADCAST_BYTES = 32 << 20
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (`verdict`, `host`, `path`) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def with_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and its `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased, and the
    path from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.
    The longest rule takes precedence; ties go to block rules, then to the longer host. If no rule
    matches, `rule` is null and the verdict is `default`. All rows are kept, including duplicates,
    and existing columns with these names are overwritten. Empty input returns no rows.

    `rules` has the columns `verdict`, `host` and `path`, and may be of any size. A null path is
    treated as empty, and rules with no host or an unknown verdict are ignored. Raises ValueError
    if a rule's host or path exceeds the length limit.
    """
    rules = _normalize_rules(rules)
    rule_stats = (
        rules.groupBy(
            least(size(_host_labels()), lit(MAX_HOST_CHARS)).alias("labels"),
            least(length("path"), lit(MAX_PATH_CHARS + 1)).alias("path_chars"),
        )
        .agg(
            F.max(length("host")).alias("host_chars"),
            F.sum(octet_length("rule") + 128).alias("bytes"),
        )
        .collect()
    )
    if any(
        row.host_chars > MAX_HOST_CHARS or row.path_chars > MAX_PATH_CHARS
        for row in rule_stats
    ):
        raise ValueError("a rule's host or path is too long")
    precedence = struct(length("rule"), "verdict", length("host"), "rule")
    hashed_rules = rules.select(
        _hash_host_and_path("host", "path").alias("listed"),
        precedence.alias("precedence"),
    )
    # Collect rules that share a hash prefix into one row, so the prefix is the only join key.
    hashed_rules = hashed_rules.groupBy(
        substring("listed", 1, prefix_bytes).alias("prefix")
    ).agg(collect_list(struct("listed", "precedence")).alias("candidates"))
    if sum(row.bytes for row in rule_stats) <= _BROADCAST_BYTES:
        hashed_rules = broadcast(hashed_rules)
    parsed_pages = pages.drop("rule", "verdict").withColumns(_extract_host_and_path())
    verified_rules = F.filter(
        "candidates", lambda rule: rule["listed"] == col("digest")
    )
    matches = (
        _build_lookup_digests(
            parsed_pages.select("host", "path").distinct(),
            [row[:2] for row in rule_stats],
        )
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
        .join(hashed_rules, "prefix")
        .select("host", "path", inline(verified_rules))
    )
    best_matches = aggregate_for_skew_join(
        matches, ["host", "path"], F.max("precedence").alias("best")
    )
    verdicts = best_matches.select("host", "path", "best.rule", "best.verdict")
    return parsed_pages.join(verdicts, ["host", "path"], "left").withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _extract_host_and_path() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_labels() -> Column:
    return split("host", r"\.")


def _hash_host_and_path(host: Column | str, path: Column | str) -> Column:
    """Return the SHA-256 digest of the host and path, delimited by `?` as neither contains one."""
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
        .select("verdict", host.alias("host"), path.alias("path"))
        .distinct()
        .withColumn("rule", concat("host", "path"))
    )


def _build_lookup_digests(
    urls: DataFrame, rule_sizes: list[tuple[int, int]]
) -> DataFrame:
    """Hash each host suffix and path prefix whose (label count, path length) is in `rule_sizes`."""
    sizes = ", ".join(f"struct({labels}, {chars})" for labels, chars in rule_sizes)
    sizes = expr(f"array({sizes})").cast("array<struct<labels: int, chars: int>>")
    host_suffix = array_join(
        F.slice(_host_labels(), -col("labels"), col("labels")), "."
    )
    return (
        urls.select("host", "path", inline(sizes))
        .filter(
            (size(_host_labels()) >= col("labels")) & (length("path") >= col("chars"))
        )
        .select(
            "host",
            "path",
            _hash_host_and_path(host_suffix, left("path", "chars")).alias("digest"),
        )
    )
