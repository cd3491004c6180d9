"""Test that pseudonymisation is format-preserving, consistent and reversible. All keys and PII are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillroll.llm.feistel import KeyedPermutation
from tillroll.llm.pseudonyms import pseudonymise, depseudonymise, rewrite_text
from tillroll.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    get_pseudonym_key,
    pseudonymised_documents,
    read_table,
)

TEST_KEY = b"made-up key"
PII_SAMPLES = [
    ("email", "Ann.Lee+news_7@mail-2.example.org"),
    ("email", "josé@example.com"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("ssn", "078-05-1120"),
    ("ip_address", "192.0.2.55"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+4930901820123"),
    ("date", "2020-02-29"),
    ("date", "31.12.1999"),
    ("date", "12/31/1999"),
]


def pseudonymise_text(text, key=TEST_KEY):
    return rewrite_text(text, KeyedPermutation(key))[0]


def shape(text):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_a_single_invertible_cycle(size):
    forward = KeyedPermutation(TEST_KEY)
    inverse = KeyedPermutation(TEST_KEY, -1)
    cycle = [0]
    for _ in range(size):
        cycle.append(forward.number(cycle[-1], size, "test"))
        assert inverse.number(cycle[-1], size, "test") == cycle[-2]
    assert sorted(cycle[1:]) == list(range(size))


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonym_is_a_different_valid_value_with_same_format(kind, value):
    text = f"é: see ({value}), or\n{value}."
    for key in (b"%d" % i for i in range(40)):
        pseudonymised, spans = rewrite_text(text, KeyedPermutation(key))
        first, second = (
            pseudonymised[start : start + length] for start, length, _ in spans
        )
        assert (
            first == second != value
            and shape(pseudonymised) == shape(text)
            and spans[0] == (8, len(value), kind)
        )
        assert rewrite_text(pseudonymised, KeyedPermutation(key, -1)) == (text, spans)
    assert pseudonymise_text(value) != pseudonymise_text(value, b"another made-up key")


def test_ignores_invalid_and_embedded_numbers():
    text = (
        "4111111111111112, 0.4111111111111111, id4111111111111111, 000-12-3456, 666-12-3456, 256.1.1.1, 1.2.3.4.5, "
        "01.2.3.4, 2021-02-29, 13/13/2020, 1850-01-01, GB83 WEST 1234 5698 7654 32, @name, a@b, version 2.0, 12,345"
    )
    assert rewrite_text(text, KeyedPermutation(TEST_KEY)) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_text("4111111111111111")
    assert pseudonymise_text("ANN@EXAMPLE.ORG").lower() == pseudonymise_text(
        "ann@example.org"
    )
    phones = ["+1 (202) 555-0143", "202-555-0143", "+12025550143"]
    assert (
        len({re.sub(r"\D", "", pseudonymise_text(phone))[-10:] for phone in phones})
        == 1
    )
    rng = random.Random(1)
    for original_date in (
        date(1900, 1, 1) + timedelta(rng.randrange(73_000)) for _ in range(300)
    ):
        pseudonym_date = date.fromisoformat(
            pseudonymise_text(f"{original_date}T10:00:00")[:10]
        )
        for date_format in [
            "%Y/%m/%d",
            "%d.%m.%Y",
            "%d %B %Y",
            "%B %d, %Y",
            *["%m/%d/%Y"] * (original_date.day > 12),
        ]:
            assert (
                datetime.strptime(
                    pseudonymise_text(original_date.strftime(date_format)), date_format
                ).date()
                == pseudonym_date
                != original_date
            )


def test_adjacent_values_are_pseudonymised_independently():
    values = [
        "+1 (202) 555-0143",
        "4111111111111111",
        "192.0.2.55",
        "ann@example.org",
        "2020-02-29",
        "078-05-1120",
    ]
    for first in values:
        for second in values:
            assert (
                pseudonymise_text(f"{first} {second}")
                == f"{pseudonymise_text(first)} {pseudonymise_text(second)}"
            )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = (
        f"{generate_text(1, 100_000)} {'7' * 50_000} {'a.' * 50_000}@ 192.0.2.55"
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), *[(None, "ann@example.org")] * 2]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), ["pseudonyms", "spans"]
    )
    pseudonymised_df = pseudonymise(docs_df, TEST_KEY)
    assert collect_sorted_rows(
        pseudonymised_df.where("size(pseudonyms) = 0").select("doc_id", "text")
    ) == list(enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(
        depseudonymise(pseudonymised_df, TEST_KEY).drop("pseudonyms")
    ) == collect_sorted_rows(docs_df.drop("pseudonyms"))
    assert pseudonymise(create_documents_df(spark, []), TEST_KEY).collect() == []


def test_warns_on_missing_key_and_rejects_empty_key(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_pseudonym_key(spark)
    with pytest.raises(ValueError, match="empty"):
        pseudonymise(create_documents_df(spark, []), b"")


def test_pseudonymises_sample_corpus_reversibly_without_shuffle(spark, sample):
    spark.conf.set(PSEUDONYM_SECRET_CONF, TEST_KEY.decode())
    pseudonymised_df = pseudonymised_documents(spark, sample)
    spark.conf.unset(PSEUDONYM_SECRET_CONF)
    assert "Exchange" not in get_physical_plan(pseudonymised_df)
    original_rows = collect_sorted_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    assert (
        collect_sorted_rows(
            depseudonymise(pseudonymised_df, TEST_KEY).select("doc_id", "text")
        )
        == original_rows
    )
    for (_, before), (_, after) in zip(
        original_rows, collect_sorted_rows(pseudonymised_df.select("doc_id", "text"))
    ):
        assert not any(
            value in after
            for value in re.findall(
                r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}", before
            )
        )
