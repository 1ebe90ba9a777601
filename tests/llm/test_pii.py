"""All numbers, addresses and secrets in this module are synthetic test data."""

import ipaddress
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from lossrun.llm import pii, queries
from lossrun.llm.feistel import permute
from tests.llm.support import (
    documents,
    executed_plan,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

KEY = "a key for the tests"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9792000000000003": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "+1 (664) 555-0178": "phone",
    "664.555.0178": "phone",
    "+16645550178": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.44": "ip",
    "2001:db8:0:1:1:8a2e:370:7334": "ip",
    "2001:db8::ff00:42:8329": "ip",
    "00:00:5E:00:53:AF": "mac",
    "1984-12-25": "date",
    "12/25/1984": "date",
    "25.12.1984": "date",
    "December 25, 1984": "date",
    "25 December 1984": "date",
    "ann.lee14@mail.example.com": "email",
    "Ann.Lee14@Mail.Example.com": "email",
    "AKIA" + "MADEUPFORTESTS00": "secret",
    "password=0123456789abcdef": "secret",
    'token = "made-up-token-42': "secret",
}
NON_PII_TEXTS = [
    None,
    "",
    "4111111111111112 has a wrong check digit, and so has DE88370400440532013000",
    "2023-02-30, 13/13/2020 and 1776-07-04 are no birthdays",
    "version 1.2.3.4.5, 999.1.1.1, 000-12-3456, v2.0, 12345 and 3.4111111111111111",
    "at 12:30:45, std::vector, face::add and 1:2:3 are no addresses",
    "the secret: kindness. me@home, x4111111111111111",
    "1" * 100_000 + " " + "a." * 50_000 + "@",
]


@pytest.fixture(scope="module")
def results(spark):
    texts = [*(f"see {value}." for value in PII_TYPE_BY_VALUE), *NON_PII_TEXTS]
    texts += [
        f"{generate_text(0, 100_000)} {' '.join(reversed(PII_TYPE_BY_VALUE))}"
    ] * 2
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "before", F.col("text")
    )
    pseudonymised_df = pii.pseudonymise(docs_df, KEY)
    assert pseudonymised_df.columns == [*docs_df.columns, "pii"]
    return (
        pseudonymised_df.select("doc_id", "before", "text", "pii")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def pseudonyms(results):
    return {value: row.text[4:-1] for value, row in zip(PII_TYPE_BY_VALUE, results)}


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(card_number):
    reversed_digits = enumerate(reversed(extract_digits(card_number)))
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in reversed_digits)
        % 10
        == 0
    )


def test_replaces_all_pii_and_preserves_format(results, pseudonyms):
    def to_format_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))

    for (value, pii_type), row in zip(PII_TYPE_BY_VALUE.items(), results):
        assert [tuple(entry) for entry in row.pii] == [(pii_type, pseudonyms[value])]
        assert pseudonyms[value] != value
        assert "December" in value or to_format_mask(
            pseudonyms[value]
        ) == to_format_mask(value)


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(
        passes_luhn(pseudonyms[value])
        for value in PII_TYPE_BY_VALUE
        if PII_TYPE_BY_VALUE[value] == "card"
    )
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value in PII_TYPE_BY_VALUE
        if PII_TYPE_BY_VALUE[value] == "iban"
    ):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        ipaddress.ip_address(pseudonyms[value])
        for value in PII_TYPE_BY_VALUE
        if PII_TYPE_BY_VALUE[value] == "ip"
    )
    assert re.fullmatch("password=[0-9a-f]+", pseudonyms["password=0123456789abcdef"])


def test_pseudonyms_are_consistent_across_formats_and_documents(results, pseudonyms):
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert (
        len(
            {
                extract_digits(pseudonym)[-10:]
                for value, pseudonym in pseudonyms.items()
                if "0178" in value
            }
        )
        == 1
    )
    assert (
        len(
            {
                pseudonym.lower()
                for value, pseudonym in pseudonyms.items()
                if "@" in value
            }
        )
        == 1
    )
    dates = (
        pseudonym
        for value, pseudonym in pseudonyms.items()
        if PII_TYPE_BY_VALUE[value] == "date"
    )
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y")
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1
    expected = f"{generate_text(0, 100_000)} {' '.join(reversed(pseudonyms.values()))}"
    assert results[-1].text[-700:] == expected[-700:]
    assert results[-1].text == results[-2].text == expected


def test_non_pii_text_is_unchanged(results):
    rows = results[len(PII_TYPE_BY_VALUE) :][: len(NON_PII_TEXTS)]
    assert [(row.text, row.pii) for row in rows] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_depseudonymise_restores_text_only_with_correct_key(spark, results):
    pseudonymised_df = documents(spark, [row.text for row in results])
    assert collect_sorted_tuples(pii.depseudonymise(pseudonymised_df, KEY)) == [
        (row.doc_id, row.before) for row in results
    ]
    wrong_key_rows = collect_sorted_tuples(
        pii.depseudonymise(pseudonymised_df, "another key")
    )[: len(PII_TYPE_BY_VALUE)]
    assert not {text for _, text in wrong_key_rows} & {row.before for row in results}


def test_feistel_cipher_is_a_permutation(spark):
    domain = list(product(range(7), range(10), range(3)))
    domain_df = spark.createDataFrame(
        [(symbols,) for symbols in domain], "symbols array<int>"
    )
    ciphertext_col = permute(F.col("symbols"), F.lit([7, 10, 3]), F.lit("tweak"), KEY)
    ciphertexts = [
        tuple(symbols) for (symbols,) in domain_df.select(ciphertext_col).collect()
    ]
    assert sorted(ciphertexts) == domain
    assert sum(a == b for a, b in zip(domain, ciphertexts)) < 10


def test_pseudonymise_handles_empty_input(spark):
    assert pii.pseudonymise(documents(spark, []), KEY).isEmpty()


def test_corpus_is_pseudonymised_without_python_udfs_or_shuffle(spark, small_tables):
    result_df = queries.pseudonymised_texts(spark, small_tables)
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(result_df))
    original_texts = dict(
        collect_sorted_tuples(
            queries.read_corpus(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|AKIA\w{16}|[0-9a-f]{18,}"
    )
    assert any(map(pii_pattern.search, original_texts.values()))
    for doc_id, text in collect_sorted_tuples(result_df, "doc_id", "text"):
        pii_values = [
            x
            for x in pii_pattern.findall(original_texts[doc_id])
            if not x.isdigit() or passes_luhn(x)
        ]
        assert not any(value in text for value in pii_values)
        assert pii_values or text == original_texts[doc_id]
