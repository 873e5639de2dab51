"""Tests for URL filtering against fixed cases, a reference matcher and SQL. URLs are synthetic."""

import random

import duckdb
import pytest

from quoteloom.catalog import get_equivalent_sql
from quoteloom.llm import queries
from quoteloom.llm.url_filter import create_rule_table, with_verdicts
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, uses_skew_join
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string"
EXPECTED_BY_URL = {
    "https://example.org/es/a?b": ("example.org", "/es/a", "example.org/es/", "block"),
    "https://A.B.Example.ORG/en/12#x": (
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
    "://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts_match_expected_values(spark):
    host = "a." * 20_000 + "com"
    path = "/de/" * 50_000
    cases = {
        **EXPECTED_BY_URL,
        f"http://{host}{path}": (host, path, "com/de/", "block"),
    }
    rows = [(None, ""), (0, next(iter(cases))), *enumerate(cases)]
    pages = table(spark, PAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS digest"
    )
    verdicts_df = with_verdicts(pages, create_rule_table(spark, queries.URL_RULES))
    assert collect_sorted_rows(
        verdicts_df, "page_id", "digest", "host", "path", "rule", "verdict"
    ) == [(page_id, 3, *cases[url]) for page_id, url in rows]


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = random.Random(6)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 5)))

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matching_rules)[1::2] if matching_rules else ("block", None)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    addresses = [generate_host_and_path() for _ in range(500)]
    pages = table(
        spark,
        PAGE_SCHEMA,
        enumerate(f"http://{host}{path}" for host, path in addresses),
    )
    invalid_rules = [("block", None, "/"), (None, "a", "/"), ("perhaps", "a", None)]
    rules_df = table(
        spark, "verdict string, host string, path string", rules * 2 + invalid_rules
    )
    verdicts_df = with_verdicts(pages, rules_df, default="block", prefix_bytes=1)
    actual = [
        row[1:]
        for row in collect_sorted_rows(verdicts_df, "page_id", "verdict", "rule")
    ]
    assert actual == [get_expected_verdict(*address) for address in addresses]


def test_hot_url_uses_skew_join(spark):
    url_expr = "CONCAT('http://a.org/', IF(id % 3 = 0, 0, id)) AS url"
    pages = spark.range(9000, numPartitions=4).selectExpr("id AS page_id", url_expr)
    assert uses_skew_join(
        with_verdicts(pages, create_rule_table(spark, queries.URL_RULES))
    )


def test_handles_empty_tables_and_rejects_overlong_rules(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "http://a/")])
    assert collect_sorted_rows(
        with_verdicts(pages, create_rule_table(spark, [])), "verdict"
    ) == [("allow",)]
    assert (
        collect_sorted_rows(
            with_verdicts(pages.limit(0), create_rule_table(spark, queries.URL_RULES))
        )
        == []
    )
    with pytest.raises(ValueError, match="too long"):
        with_verdicts(pages, create_rule_table(spark, [("block", "a" * 254, "/")]))


def test_verdicts_match_equivalent_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(
            get_equivalent_sql(queries.url_verdicts)
        ).to_arrow_table()
    assert_same_rows(queries.url_verdicts(spark, sample_dir).toArrow(), expected)
