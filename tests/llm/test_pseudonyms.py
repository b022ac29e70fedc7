"""Tests that pseudonymisation is format-preserving, consistent and reversible. All values and keys are synthetic."""

from __future__ import annotations

import datetime
import ipaddress
import itertools
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from citytraits.execution import create_local_df
from citytraits.llm import feistel
from citytraits.llm.pseudonyms import pseudonymise, reidentify
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    passes_luhn,
    select_columns,
    collect_records,
)

KEY = "made-up key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "phone": [
        "+1 (212) 555-0123",
        "212-555-0123",
        "(212)555.0123",
        "+12125550123",
        "+44 20 7946 0958",
        "123-055-0123",
    ],
    "ssn": ["123-45-6789", "665-01-0001", "667-99-9999", "899-10-1000"],
    "ipv4": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "2020/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": ["jo.doe42@mail.example.com", "JO.DOE42@MAIL.EXAMPLE.COM"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
        "BE68 5390 0754 7034",
    ],
}
SPELLED_DATES = ["29 February 2020", "February 29, 2020", "1 January 1900"]
NON_PII_VALUES = [
    "4111111111111112",
    "x4111111111111111",
    "212-555-012",
    "666-45-6789",
    "123-00-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "13/13/2020",
    "31 April 2020",
    "DE88370400440532013000",
    "DE8937040044053201300",
    "Licence 4.0, page 1234, at 12:30 @home",
    "",
    None,
]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str | None, dict]:
    rows = [
        (None, value, value)
        for value in [
            *itertools.chain(*PII_VALUES.values()),
            *SPELLED_DATES,
            *NON_PII_VALUES,
        ]
    ]
    docs_df = make_documents(spark, rows, "doc_id long, text string, original string")
    return {row["original"]: row for row in collect_records(pseudonymise(docs_df, KEY))}


@pytest.mark.parametrize("kind", PII_VALUES)
def test_replaces_pii_with_valid_value_in_same_format(pseudonyms, kind):
    def to_format_mask(text: str) -> str:
        return re.sub(
            "[a-z]",
            "a",
            re.sub(
                "[A-Z]", "A", re.sub(r"\d+" if kind == "ipv4" else r"\d", "9", text)
            ),
        )

    for value in PII_VALUES[kind]:
        row = pseudonyms[value]
        assert (row["kinds"], row["n_replaced"], to_format_mask(row["text"])) == (
            [kind],
            1,
            to_format_mask(value),
        )
        assert row["text"] != value
        assert kind != "card" or passes_luhn(row["text"]) and row["text"][0] == value[0]
        assert kind != "ipv4" or ipaddress.IPv4Address(row["text"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    by_kind = {
        kind: [pseudonyms[value]["text"] for value in values]
        for kind, values in PII_VALUES.items()
    }
    assert len({re.sub(r"\D", "", card) for card in by_kind["card"][:3]}) == 1
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in by_kind["phone"][:4]}) == 1
    assert (
        len(
            set(
                map(
                    datetime.datetime.strptime,
                    by_kind["date"],
                    ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d"],
                )
            )
        )
        == 1
    )
    assert by_kind["email"][0].upper() == by_kind["email"][1] and by_kind["email"][
        0
    ].endswith("@mail.example.com")


def test_iban_keeps_country_code_and_has_valid_check_digits(pseudonyms):
    ibans = [pseudonyms[value]["text"].replace(" ", "") for value in PII_VALUES["iban"]]
    assert ibans[0] == ibans[1] and [iban[:2] for iban in ibans] == [
        "DE",
        "DE",
        "GB",
        "BE",
    ]
    for iban in ibans:
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_spelled_and_numeric_dates_map_to_same_date(pseudonyms):
    date = datetime.date.fromisoformat(pseudonyms["2020-02-29"]["text"])
    spelled_dates = [pseudonyms[value]["text"] for value in SPELLED_DATES[:2]]
    assert spelled_dates == [
        f"{date.day} {date:%B %Y}",
        f"{date:%B} {date.day}, {date.year}",
    ]


def test_values_failing_validation_are_unchanged(pseudonyms):
    assert [
        (pseudonyms[text]["text"], pseudonyms[text]["kinds"]) for text in NON_PII_VALUES
    ] == [(text, []) for text in NON_PII_VALUES]


def test_reidentify_restores_text_only_with_same_key(spark):
    rng, values = Random(14), [
        *itertools.chain(*PII_VALUES.values()),
        *SPELLED_DATES,
        *NON_PII_VALUES[:-1],
    ]
    values += [
        "{:03}-{:02}-{:04}".format(*map(rng.randrange, (1000, 100, 10_000)))
        for _ in range(99)
    ]
    values += [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(rng.randrange(73049)))
        for _ in range(99)
    ]
    separators = [", ", ".\n", " é ", "### "]
    texts = [
        "".join(value + rng.choice(separators) for value in rng.sample(values, 40))
        for _ in range(9)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (10, None),
        (11, "a." * 300_000 + " 192.0.2.1"),
    ]
    pseudonymised_df = pseudonymise(make_documents(spark, rows), KEY)
    assert select_columns(
        collect_records(reidentify(pseudonymised_df, KEY)), "doc_id", "text"
    ) == sort_rows(rows)
    assert not {
        row["text"]
        for row in collect_records(reidentify(pseudonymised_df, "another made-up key"))
    } & set(texts)
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymised_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain = [
        list(digits) for digits in itertools.product(range(3), range(10), range(7))
    ]
    permuted_col = feistel.permute(F.col("digits"), F.lit([3, 10, 7]), F.lit(KEY))
    pairs = (
        create_local_df(spark, zip(domain, strict=True), "digits array<int>")
        .select("digits", permuted_col)
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == domain
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert collect_records(pseudonymise(make_documents(spark, []), KEY)) == []
    with pytest.raises(ValueError, match="need a key"):
        pseudonymise(make_documents(spark, []), "")
