"""Tests that pseudonymisation preserves format, validity and referential integrity.

All identifiers and keys in this module are synthetic.
"""

import re
from datetime import datetime

import pytest

from meterflow.llm.feistel import Permutation
from meterflow.llm.identifiers import iban_remainder, luhn_remainder
from meterflow.llm.pseudonyms import pseudonymise

KEY = b"made up for the test"
IDENTIFIERS = {
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (017) 555-0142": "phone",
    "202.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2016-02-29": "date",
    "31.12.1999": "date",
    "Jo.Doe+7@mail3.example.com": "email",
    "éçaß.12@example.org": "email",
    'token = "0123456789abcdef0123': "secret",
}
NON_IDENTIFIERS = [
    "Version 2.0 of 1999 costs 1,234.56 at 12:30",
    "300.1.2.3 and 1.2.3.4.5",
    "2015-02-29 and 2015-13-01",
    "000-12-3456 and 666-12-3456",
    "1234567890123 and 3.1415926535897932",
    "meet @ noon",
    "",
    None,
]


@pytest.fixture
def rewrite(documents):
    def pseudonymise_texts(texts, key=KEY, **options):
        return (
            pseudonymise(documents(enumerate(texts)), key, **options)
            .orderBy("doc_id")
            .collect()
        )

    return pseudonymise_texts


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [Permutation(KEY).of_number(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        n != m for n, m in enumerate(permuted)
    )
    assert [Permutation(KEY, True).of_number(m, size, "t") for m in permuted] == list(
        range(size)
    )


def test_pseudonymisation_preserves_format_and_round_trips(rewrite):
    def to_format_mask(text):
        return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))

    texts = [f"Öl, {value}!! end." for value in IDENTIFIERS]
    rows = rewrite(texts)
    for (value, kind), text, row in zip(IDENTIFIERS.items(), texts, rows):
        assert value not in row.text and to_format_mask(row.text) == to_format_mask(
            text
        )
        assert row.replaced == [(kind, 4, 4 + len(value))]
    assert [
        row.text for row in rewrite([row.text for row in rows], inverse=True)
    ] == texts


def test_adjacent_identifiers_are_all_replaced(rewrite):
    values = [
        value for value, kind in IDENTIFIERS.items() if not value.startswith("+44")
    ]
    pseudonym_by_value = dict(zip(values, (row.text for row in rewrite(values))))
    pairs = [(a, b) for a in values for b in values]
    for (a, b), row in zip(pairs, rewrite([f"{a} {b}" for a, b in pairs])):
        assert row.text == f"{pseudonym_by_value[a]} {pseudonym_by_value[b]}"


def test_pseudonyms_are_valid_and_consistent_across_formats(rewrite):
    texts = ["4111111111111111", "4111-1111-1111-1111", "DE89370400440532013000"]
    texts += [
        "2016-03-05",
        "March 5, 2016",
        "03/05/2016",
        "+1 (202) 555-0142",
        "202-555-0142",
    ]
    (
        card,
        dashed_card,
        iban,
        iso_date,
        long_date,
        us_date,
        intl_phone,
        national_phone,
    ) = (row.text for row in rewrite(texts))
    assert luhn_remainder(card) == 0 and dashed_card.replace("-", "") == card
    assert iban_remainder(iban) == 1
    parsed_date = datetime.fromisoformat(iso_date)
    assert (
        parsed_date
        == datetime.strptime(long_date, "%B %d, %Y")
        == datetime.strptime(us_date, "%m/%d/%Y")
    )
    assert re.sub(r"\D", "", intl_phone) == "1" + national_phone.replace("-", "")
    assert rewrite(texts[:1], b"another made-up key")[0].text != card


def test_non_identifiers_and_unselected_kinds_are_unchanged(rewrite):
    texts = [*NON_IDENTIFIERS, "7" * 200_000, "a." * 50_000 + "@"]
    assert [(row.text, row.replaced) for row in rewrite(texts)] == [
        (text, []) for text in texts
    ]
    assert rewrite(["192.0.2.17"], kinds=["date"])[0].text == "192.0.2.17"
