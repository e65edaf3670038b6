"""Test PII replacement with surrogates. All names, numbers and credentials are synthetic."""

import ipaddress
import re

import pytest

from roadbeat.llm.pii import replace_personal_data
from roadbeat.llm.pii_patterns import GIVEN_NAMES, HAN_FAMILY, HAN_FEMALE, HAN_MALE

DOCS_SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, row STRING"

PHONES = ("(017) 555-7713", "017-555-7713")
CARDS = ("4111 1111 1111 1111", "4111111111111111")
RUSSIAN_NAMES = ("Ольга", "Петрова", "Иван", "Петров")

# Each sample pairs an input text with its expected entities, as {value: kind}.
SAMPLES = [
    ("Write to Jo.Doe9@mail.example.com!", {"Jo.Doe9@mail.example.com": "email"}),
    ("JO.DOE9@MAIL.EXAMPLE.COM", {"JO.DOE9@MAIL.EXAMPLE.COM": "email"}),
    ("Call +1 (017) 555-7713 😀 or 017-555-7713.", dict.fromkeys(PHONES, "phone")),
    (
        "Tel. +49 30 1234567, ssn 078-05-1120",
        {"30 1234567": "phone", "078-05-1120": "ssn"},
    ),
    ("4111 1111 1111 1111 or 4111111111111111", dict.fromkeys(CARDS, "card")),
    ("Pay DE89 3704 0044 0532 0130 00", {"DE89 3704 0044 0532 0130 00": "iban"}),
    (
        "At 10.200.3.44, 2001:db8::ff00:42",
        {"10.200.3.44": "ipv4", "2001:db8::ff00:42": "ipv6"},
    ),
    ('my_token = "04dbebab91ab85687d33" ok', {"04dbebab91ab85687d33": "secret"}),
    (
        "Anna Brandt met Dr. Okafor.",
        {"Anna": "name", "Brandt": "name", "Okafor": "name"},
    ),
    ("Это Ольга Петрова и Иван Петров", dict.fromkeys(RUSSIAN_NAMES, "name")),
    (
        "To FR14 2004 1010 0505 0001 3M02 606 NOW",
        {"FR14 2004 1010 0505 0001 3M02 606": "iban"},
    ),
    ("At fe80::1ff:fe23:4567:890a.", {"fe80::1ff:fe23:4567:890a": "ipv6"}),
    ("password=correcthorsebattery", {"correcthorsebattery": "secret"}),
    (
        "John F. Kenwood and Dr. O'Brien",
        dict.fromkeys(["John", "Kenwood", "Brien"], "name"),
    ),
    (
        "Maria de la Cruz met Oluwa Smith",
        dict.fromkeys("Maria Cruz Oluwa Smith".split(), "name"),
    ),
    (
        "By Juan Pablo Ruiz Soto Vega.",
        dict.fromkeys("Juan Pablo Ruiz Soto Vega".split(), "name"),
    ),
    (
        "Mrs. Ngozi Eze and Mr. Tariq Noor",
        dict.fromkeys("Ngozi Eze Tariq Noor".split(), "name"),
    ),
    ("我和王伟，李娜去", dict.fromkeys(["王伟", "李娜"], "name")),
]
PII_FREE_TEXTS = [
    None,
    "",
    "On 01.02.2024 at 12:30:45, version 1.2.3.4.5 cost 1999 2000 2001 2002 euros.",
]
PII_FREE_TEXTS += [
    "Thank you John The end. The cat sat.",
    "Yesterday Smith took x[1::2] and std::abs",
]
PII_FREE_TEXTS += [
    "The token = expired. Anna left. New York",
    "word " * 200_000,
    "a." * 50_000 + "@",
]


def run_pii_replacement(spark, texts, key="k"):
    docs = spark.createDataFrame(
        [(n, text, -1, "x") for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    return (
        replace_personal_data(docs, key, "spans", "n_chars").orderBy("doc_id").collect()
    )


def extract_entities(row):
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.fixture(scope="module")
def rows(spark):
    extra_texts = ["Mrs. Brandt is here. Brandt says so."]
    return run_pii_replacement(
        spark, [text for text, _ in SAMPLES] + extra_texts + PII_FREE_TEXTS
    )


@pytest.fixture(scope="module")
def surrogate(rows):
    pairs = (
        zip(entities, extract_entities(row), strict=True)
        for (_, entities), row in zip(SAMPLES, rows)
    )
    return {
        original: replacement
        for row_pairs in pairs
        for original, replacement in row_pairs
    }


def test_replaces_only_pii_entities(rows):
    for (text, entities), row in zip(SAMPLES, rows):
        assert [span.kind for span in row.spans] == list(entities.values())
        pattern = "|".join(map(re.escape, entities))
        replacements = iter(extract_entities(row))
        assert row.text == re.sub(pattern, lambda _: next(replacements), text)
        assert not set(extract_entities(row)) & set(entities)
        assert (row.n_chars, row.row) == (len(row.text), "x")
    assert [row[1:] for row in rows[-len(PII_FREE_TEXTS) :]] == [
        (text, -1, "x", []) for text in PII_FREE_TEXTS
    ]


def test_surrogate_is_consistent_across_entity_variants(rows, surrogate):
    assert (
        surrogate["Jo.Doe9@mail.example.com"].upper()
        == surrogate["JO.DOE9@MAIL.EXAMPLE.COM"]
    )
    for first, second in (PHONES, CARDS):
        assert re.findall(r"\d", surrogate[first]) == re.findall(
            r"\d", surrogate[second]
        )
    assert extract_entities(rows[len(SAMPLES)]) == [surrogate["Brandt"]] * 2


def test_surrogates_preserve_format_and_have_valid_checksums(surrogate):
    assert re.fullmatch(
        r"\w\w\.\w{3}\d@\w{4}\.\w{7}\.com", surrogate["Jo.Doe9@mail.example.com"]
    )
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", surrogate["(017) 555-7713"])
    assert re.fullmatch("[0-9a-f]{20}", surrogate["04dbebab91ab85687d33"])
    assert ipaddress.ip_address(surrogate["10.200.3.44"]).version == 4
    assert ipaddress.ip_address(surrogate["2001:db8::ff00:42"]).version == 6
    card = surrogate["4111111111111111"]
    luhn = sum(
        sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(card))
    )
    assert (card[0], len(card), luhn % 10) == ("4", 16, 0)
    iban = surrogate["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def test_name_surrogates_preserve_gender_and_script(surrogate):
    assert surrogate["Anna"] in GIVEN_NAMES["latin", "female"].split()
    assert surrogate["Ольга"] in GIVEN_NAMES["cyrillic", "female"].split()
    assert surrogate["Иван"] in GIVEN_NAMES["cyrillic", "male"].split()
    assert re.fullmatch("[А-Я][а-я]{3}ова", surrogate["Петрова"])
    assert re.fullmatch("[A-Z][a-z]{5}", surrogate["Okafor"])


def test_surrogates_for_unknown_names_are_pronounceable_and_match_title_gender(
    surrogate,
):
    syllables = "[aeiou]?([^aeiou][aeiou])*[^aeiou]"
    for name, suffix in {
        "Ngozi": "a",
        "Tariq": "o",
        "Kenwood": "",
        "Brandt": "",
    }.items():
        assert re.fullmatch(syllables + suffix, surrogate[name].lower())
    assert re.fullmatch(f"[{HAN_FAMILY}][{HAN_MALE}]", surrogate["王伟"])
    assert re.fullmatch(f"[{HAN_FAMILY}][{HAN_FEMALE}]", surrogate["李娜"])


def test_replaces_names_case_insensitively_in_long_duplicate_rows_with_null_ids(spark):
    template = (
        "{0} {1} signed. {2} {3}, director. Ask {4} {5} about the brown dog."
        + " on" * 100_000
    )

    def render_text(*name):
        return template.format(*name, *map(str.upper, name), *map(str.lower, name))

    docs = spark.createDataFrame(
        [(None, render_text("Anna", "Brown"), 0, "x")] * 2, DOCS_SCHEMA
    )
    first, second = replace_personal_data(docs, "k", "spans").collect()
    name = extract_entities(first)[:2]
    assert (
        first == second
        and first.text == render_text(*name)
        and not {"Anna", "Brown"} & set(name)
    )


def test_surrogates_are_collision_free_in_dense_value_space_and_depend_on_key(
    spark, surrogate
):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 7)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    *actual, rekeyed = run_pii_replacement(
        spark, [*addresses, addresses[0], "10.200.3.44"], key="another"
    )
    texts = [row.text for row in actual]
    assert texts[0] == texts[-1] and len(set(texts) - set(addresses)) == len(addresses)
    assert rekeyed.text != surrogate["10.200.3.44"]


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
