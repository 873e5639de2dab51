"""Tests for consistent, format-preserving pseudonymization. All keys and PII are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from quoteloom.llm import queries
from quoteloom.llm.feistel import Permutation
from quoteloom.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    pseudonymize,
    restore_text,
    get_session_key,
)
from quoteloom.llm.tables import read_table
from quoteloom.llm.written_dates import DATE_FORMATS, parse_date, format_date
from quoteloom.session import using_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

KEY = b"a key for tests"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0000": "phone",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "25/12/1990": "date",
    "1.2.1990": "date",
    "5 Mar 1990": "date",
    "May 5, 1990": "date",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0:0:0:8A2E:0370:7334": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "00-00-5E-00-53-AF": "mac",
    "Ann.Example7@mail.example.org": "email",
    "İñés@example.org": "email",
}
SECRET = 'token = "' + "0123456789abcdef" * 2 + '"'
INVALID = [
    "2001-02-29",
    "000-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "GB00 WEST 1234 5698 7654 32",
]
LOOK_ALIKES = [
    "13/13/1990",
    "June 31, 1990",
    "10.1.2.1990",
    "10:15:00",
    "a::b::c",
    "dead:bee::f",
]
NUMBERS = ["version 4.0 of 2019", "3.14159265358979323", "7" * 5000]
NON_PII_TEXTS = [*EDGE_CASE_TEXTS, *INVALID, *LOOK_ALIKES, *NUMBERS]
LONG_TEXT = f"{generate_text(1, 60_000)} 4111111111111111"


@pytest.fixture(scope="module")
def results(spark) -> dict[str | None, dict]:
    texts = [
        *PII_TYPE_BY_VALUE,
        SECRET,
        *NON_PII_TEXTS,
        LONG_TEXT,
        "é 123-45-6789, 😀 192.0.2.17.",
    ]
    pseudonymized_df = pseudonymize(
        documents(spark, enumerate(texts), "pii", "spans"), KEY
    )
    rows = (
        pseudonymized_df.withColumn("restored", restore_text(KEY)).toArrow().to_pylist()
    )
    return {texts[row["doc_id"]]: row for row in rows}


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted_values = [
        Permutation(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted_values) == list(range(size))
    assert all(permuted != value for value, permuted in enumerate(permuted_values))
    restored = [
        Permutation(KEY, inverse=True).number(permuted, size, "tweak")
        for permuted in permuted_values
    ]
    assert restored == list(range(size))


def test_permutation_depends_on_key_and_tweak():
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), (b"another key", "a")]
    assert (
        len(
            {
                Permutation(key).number(5, 10**12, tweak)
                for key, tweak in key_tweak_pairs
            }
        )
        == 3
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_replaces_value_and_preserves_format(results, value):
    def to_format_mask(text: str) -> str:
        return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))

    assert results[value]["text"] != value and to_format_mask(
        results[value]["text"]
    ) == to_format_mask(value)
    assert results[value]["pii"] == [
        {"kind": PII_TYPE_BY_VALUE[value], "start": 0, "end": len(value)}
    ]


def test_pseudonyms_pass_checksum_and_format_validation(results):
    card_digits = [int(digit) for digit in results["4111111111111111"]["text"]]
    assert (
        sum(card_digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in card_digits[::2])
    ) % 10 == 0
    iban = results["GB82 WEST 1234 5698 7654 32"]["text"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(results["192.0.2.17"]["text"])
    assert re.fullmatch('token = "[0-9a-f]{32}"', results[SECRET]["text"])
    assert results[SECRET]["text"] != SECRET


def test_pseudonyms_are_consistent_across_formats(results):
    def get_pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", results[text]["text"])

    assert (
        get_pseudonym_digits("4111111111111111")
        == get_pseudonym_digits("4111-1111-1111-1111")
        == get_pseudonym_digits(LONG_TEXT)
    )
    assert get_pseudonym_digits("+1 (212) 555-0123") == "1" + get_pseudonym_digits(
        "212.555.0123"
    )
    parsed_date = datetime.strptime(results["29.02.2000"]["text"], "%d.%m.%Y")
    assert f"{parsed_date:%Y-%m-%d}" == results["2000-02-29"]["text"]


def test_network_address_pseudonyms_are_consistent_across_formats(results):
    compressed_ipv6, expanded_ipv6 = (
        results[value]["text"]
        for value, pii_type in PII_TYPE_BY_VALUE.items()
        if pii_type == "ipv6"
    )
    assert ip_address(compressed_ipv6) == ip_address(expanded_ipv6)
    colon_mac, dash_mac = (
        results[value]["text"]
        for value, pii_type in PII_TYPE_BY_VALUE.items()
        if pii_type == "mac"
    )
    assert colon_mac.upper().replace(":", "-") == dash_mac


def test_detects_pii_without_surrounding_whitespace(spark, results):
    templates = ["请联系{}谢谢", "record_{}_old", "번호는{}입니다"]
    pairs = [(template, value) for template in templates for value in PII_TYPE_BY_VALUE]
    pairs = [
        pair
        for pair in pairs
        if "_" not in pair[0] or PII_TYPE_BY_VALUE[pair[1]] != "email"
    ]
    pairs.append(("{}x12", "212.555.0123"))
    docs = documents(
        spark, enumerate(template.format(value) for template, value in pairs)
    )
    expected = [template.format(results[value]["text"]) for template, value in pairs]
    assert collect_sorted_rows(pseudonymize(docs, KEY), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_date_pseudonyms_are_valid_and_reversible_in_all_formats(spark):
    dates = [date(1999, 1, 1) + timedelta(days=n) for n in range(0, 730, 7)]
    date_strings = sorted(
        {format_date(day, date_format) for day in dates for date_format in DATE_FORMATS}
    )
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, "; ".join(date_strings))]), KEY
    )
    text, restored = pseudonymized_df.select("text", restore_text(KEY)).first()
    assert restored == "; ".join(date_strings)
    for old, new in zip(date_strings, text.split("; "), strict=True):
        assert new != old and (len(new), parse_date(new)[1]) == (
            len(old),
            parse_date(old)[1],
        )


def test_public_default_key_logs_warning(spark, caplog):
    assert get_session_key(spark) and SECRET_CONFIG_KEY in caplog.text


def test_non_pii_texts_are_unchanged(results):
    assert [
        (results[text]["text"], results[text]["pii"]) for text in NON_PII_TEXTS
    ] == [(text, []) for text in NON_PII_TEXTS]


def test_spans_use_code_point_offsets_and_other_columns_are_preserved(results):
    row = results["é 123-45-6789, 😀 192.0.2.17."]
    assert [tuple(span.values()) for span in row["pii"]] == [
        ("ssn", 2, 13),
        ("ipv4", 17, 27),
    ]
    assert row["spans"] == "spans"


def test_restore_text_recovers_original_texts(results):
    assert all(row["restored"] == text for text, row in results.items())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    duplicates_df = documents(spark, [(None, "123-45-6789")] * 2)
    first, second = collect_sorted_rows(pseudonymize(duplicates_df, KEY), "text")
    assert first == second != ("123-45-6789",)
    assert collect_sorted_rows(pseudonymize(documents(spark, []), KEY)) == []


def test_reads_key_from_session_config_and_rejects_empty_key(spark):
    with using_settings(spark, {SECRET_CONFIG_KEY: KEY.decode()}):
        assert get_session_key(spark) == KEY
    with pytest.raises(ValueError, match="empty"):
        pseudonymize(documents(spark, []), b"")


def test_replaces_all_pii_in_sample(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-f]{40}"
    )
    before = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    after = collect_sorted_rows(queries.pseudonymized_documents(spark, sample_dir))
    assert len(after) == len(before) and any(count for _, _, count in after)
    for doc_id, text, count in after:
        pii_values = pii_pattern.findall(before[doc_id])
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_values or text == before[doc_id]
