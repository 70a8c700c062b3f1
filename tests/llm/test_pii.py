"""Tests for PII pseudonymization. All names, numbers, dates and keys are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address, IPv6Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.feistel import Permutation
from orderloom.llm.pii import pseudonymize, rewrite, restore_originals, apply_pseudonyms
from orderloom.llm.settings import PSEUDONYM_KEY_SETTING, get_pseudonym_key
from tests.compare import assert_rows_equal, assert_frames_equal
from tests.llm.corpus import (
    documents,
    load_sample_texts,
    make_edge_case_rows,
    make_random_text,
)

KEY = b"test key"
FORWARD = Permutation(KEY)
BACKWARD = Permutation(KEY, backward=True)

PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "203.0.113.77": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "+1 (017) 555-0113": "phone",
    "212.555.0188": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "31/01/1984": "date",
    "February 29, 1984": "date",
    "9 May 2001": "date",
    "22nd of March, 1975": "date",
    "Oct. 3rd, 1990": "date",
    "17-Jan-2003": "date",
    "17-JAN-2003": "date",
    "FEBRUARY 29, 1984": "date",
    "3. MÄRZ 1990": "date",
    "14 août 1989": "date",
    "3. März 1990": "date",
    "5 de mayo de 1962": "date",
    "Jane.Doe+x1@mail.example.com": "email",
    "größe.12@example.org": "email",
    "用户@例子.测试": "email",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "000-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "2001:db8::1::2",
    "2021:10:30",
    "rows[2000::2] at 12:30:45 in face::add",
    "2021-02-30",
    "31 avril 2020",
    "1066-10-14",
    "version 2.0 of 2021, page 12-14",
    "ab4111111111111111cd",
    "@someone",
    "1." * 200_000,
    "a." * 200_000 + "@",
]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def mask_text(text):
    return rewrite(text, FORWARD)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_bijective_without_fixed_points(size):
    outputs = [FORWARD.number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(permuted != value for value, permuted in enumerate(outputs))
    assert [BACKWARD.number(permuted, size, "test") for permuted in outputs] == list(
        range(size)
    )


@given(st.integers(0, 10**60), st.binary(min_size=1))
def test_permutation_round_trips_for_any_value_and_key(value, key):
    permuted = Permutation(key).number(value, 10**60 + 1, "test")
    assert Permutation(key, backward=True).number(permuted, 10**60 + 1, "test") == value


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_replaces_pii_with_reversible_pseudonym_of_same_type(value):
    text, [(kind, start, stop)] = rewrite(f"😀 See {value}. Thanks", FORWARD)
    assert (kind, text[:start], text[stop:]) == (
        PII_SAMPLES[value],
        "😀 See ",
        ". Thanks",
    )
    assert value != text[start:stop] != rewrite(value, Permutation(b"another key"))[0]
    assert rewrite(text[start:stop], BACKWARD) == (value, [(kind, 0, len(value))])


@pytest.mark.parametrize("text", NON_PII_SAMPLES, ids=lambda text: text[:24])
def test_values_failing_validation_are_unchanged(text):
    assert rewrite(text, FORWARD) == (text, [])


@pytest.mark.parametrize("word", ["号码", "です", "번호", "เลข"])
def test_replaces_pii_consistently_in_scripts_without_spaces(word):
    for value in filter(str.isascii, PII_SAMPLES):
        assert mask_text(word + value + word) == word + mask_text(value) + word


def test_phone_match_excludes_trailing_extension_or_date():
    phone, day = "+1 212 555 0188", "2020-01-05"
    assert mask_text(f"{phone}x12") == f"{mask_text(phone)}x12" != f"{phone}x12"
    assert mask_text(f"{phone} {day}") == f"{mask_text(phone)} {mask_text(day)}"


def test_detects_french_ordinal_date():
    assert mask_text("1er mai 2020") == mask_text("1 mai 2020") != "1 mai 2020"


def test_pseudonyms_pass_checksum_and_format_validation():
    assert passes_luhn(mask_text("4111111111111111"))
    iban = mask_text("GB82WEST12345698765432")
    assert re.fullmatch(r"GB\d\d[A-Z]{4}\d{14}", iban)
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(mask_text("203.0.113.77"))
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", mask_text("+1 (017) 555-0113"))
    iban_with_currency = mask_text("BE68 5390 0754 7034 EUR")
    assert iban_with_currency.endswith(" EUR") and "5390 0754" not in iban_with_currency


def test_pseudonyms_are_consistent_across_formats():
    assert mask_text("4111 1111 1111 1111").replace(" ", "") == mask_text(
        "4111111111111111"
    )
    assert mask_text("+1 212-555-0188") == "+1 " + mask_text("212-555-0188")
    assert mask_text("Jane@Example.com").lower() == mask_text("jane@example.com")
    masked_date = date.fromisoformat(mask_text("1984-02-29"))
    assert mask_text("1984-02-29T10:00") == f"{masked_date}T10:00"
    assert datetime.strptime(mask_text("02/29/1984"), "%m/%d/%Y").date() == masked_date
    assert (
        datetime.strptime(mask_text("29 February 1984"), "%d %B %Y").date()
        == masked_date
    )
    assert datetime.strptime(mask_text("29-Feb-1984"), "%d-%b-%Y").date() == masked_date
    for localized_date in (
        "29 février 1984",
        "29. Februar 1984",
        "29 de febrero de 1984",
    ):
        assert re.findall(r"\d+", mask_text(localized_date)) == [
            str(masked_date.day),
            str(masked_date.year),
        ]
    address = IPv6Address("2001:db8::8a2e:370:7334")
    assert IPv6Address(mask_text(address.compressed)).exploded == mask_text(
        address.exploded
    )


def test_ordinal_suffix_matches_pseudonymized_day():
    days = {mask_text(f"1st of May {year}").split()[0] for year in range(1900, 2100)}
    assert {"1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "22nd"} <= days
    assert len(days) == len({day[:-2] for day in days})


@pytest.mark.parametrize("before", ["2024 ", "2024-", "1999 2024 ", "AB12 "])
def test_detects_card_overlapping_an_invalid_match(before):
    card = "4111 1111 1111 1111"
    assert mask_text(before + card) == before + mask_text(card)


def test_pseudonyms_are_consistent_across_documents_and_non_pii_rows_are_unchanged(
    spark,
):
    long_text = make_random_text(1, 50_000)
    rows = [
        (1, "203.0.113.77"),
        (2, f"{long_text} 203.0.113.77"),
        *make_edge_case_rows(),
    ]
    pseudonym = mask_text("203.0.113.77")
    assert_rows_equal(
        pseudonymize(documents(spark, rows), KEY).selectExpr(
            "doc_id", "text", "spans.start"
        ),
        [(1, pseudonym, (0,)), (2, f"{long_text} {pseudonym}", (len(long_text) + 1,))]
        + [(*row, ()) for row in make_edge_case_rows()],
    )
    assert_rows_equal(pseudonymize(documents(spark, []), KEY), [])


def test_corpus_pseudonymization_replaces_pii_and_round_trips(spark, small_exports):
    def extract_pii(df):
        pattern = r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
        return {
            value for row in df.collect() for value in re.findall(pattern, row.text)
        }

    original_df = documents(spark, load_sample_texts(small_exports))
    masked_df = apply_pseudonyms(original_df, KEY)
    before = extract_pii(original_df)
    after = extract_pii(masked_df)
    assert len(before) == len(after) > 20
    assert before & after == {
        value for value in before if value.isdigit() and not passes_luhn(value)
    }
    assert_frames_equal(restore_originals(masked_df, KEY), original_df)


def test_default_key_logs_warning_and_configured_key_overrides_it(
    spark, configure, caplog
):
    assert get_pseudonym_key(spark) and "anyone can undo" in caplog.text
    configure({PSEUDONYM_KEY_SETTING: "test key"})
    assert get_pseudonym_key(spark) == KEY
