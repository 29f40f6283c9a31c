"""Tests for replacing PII with surrogates. All people, addresses and numbers in this file are fictitious."""

import re
from itertools import product

import pytest

from chattrail.llm import queries
from chattrail.llm.pii.detect import find_mentions
from chattrail.llm.pii.names import SCRIPT_AND_GENDER_BY_NAME, NAME_INTRO_PHRASES
from chattrail.llm.pii.replace import replace_personal_data
from chattrail.llm.pii.surrogates import draw, iban_remainder, luhn_remainder
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_sample_dir,
    load_sample_rows,
)

KEY = b"a key for tests"
TEXTS = {
    "person": "😀 Laura Quibble met Peter Quibble; later Ms. Quibble thanked PETER.",
    "again": "Dr. Quibble wrote",
    "cyrillic": "Ольга Выдумова и Иван Выдумов",
    "greek": "Ελένη Φανταστίδου και Νίκος Φανταστίδης",
    "phone": "+1 (212) 555-0147|212.555.0147|+12125550147|212-555-0148",
    "email": "jo.ann7@mail.example.org|JO.ANN7@MAIL.EXAMPLE.ORG",
    "card": "4111 1111 1111 1111|4111111111111111",
    "iban": "DE02 1234 5678 0000 0012 34",
    "others": "192.0.2.44|2001:db8:0:0:0:0:a1:ff|000-12-3456",
}


def shape(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def replaced(spark):
    replaced_df = replace_personal_data(
        documents(spark, enumerate(TEXTS.values())), KEY
    ).orderBy("doc_id")
    return dict(zip(TEXTS, (row.text for row in replaced_df.collect())))


def test_name_surrogates_preserve_gender_and_coreference(replaced):
    female_name, surname, male_name, uppercase_name = re.fullmatch(
        r"😀 (\w+) (\w+) met (\w+) \2; later Ms\. \2 thanked (\w+)\.",
        replaced["person"],
    ).groups()
    assert {female_name, surname, male_name}.isdisjoint(
        {"Laura", "Quibble", "Peter"}
    ) and uppercase_name == male_name.upper()
    assert [
        SCRIPT_AND_GENDER_BY_NAME[name.lower()] for name in (female_name, male_name)
    ] == ["latin/female", "latin/male"]
    assert replaced["again"] == f"Dr. {surname} wrote"


@pytest.mark.parametrize(
    "script, pattern",
    [
        ("cyrillic", r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов"),
        ("greek", r"(\w+) [Α-ω]+ίδου και (\w+) [Α-ω]+ίδης"),
    ],
)
def test_name_surrogates_preserve_script(replaced, script, pattern):
    given_names = re.fullmatch(pattern, replaced[script]).groups()
    assert [SCRIPT_AND_GENDER_BY_NAME[name.lower()] for name in given_names] == [
        f"{script}/female",
        f"{script}/male",
    ]
    assert len(set(replaced[script].split()) & set(TEXTS[script].split())) == 1


@pytest.mark.parametrize(
    "marked",
    [
        "Mrs. [Zenobia] [Quibble] rang, and [Quibble] left.",
        "[José] [Inventález] [Ficticio] vino de Lima.",
        "[Laura] J.K. [Quibble] and Dr. J. [Fable] met [Hans] von der [Erfindung].",
        "Herr Prof. Dr. [Erdacht] und Frau [Erdacht-Ersonnen]",
        "Hello, my name is [Zebulon] [Quibble]. Me llamo [Eufrasia]. Меня зовут [Василиса].",
        "[Zebulon] [Quibble] <[zebulon.quibble7@example.org]> of Big Example",
    ],
)
def test_detects_every_word_of_full_name(marked):
    text = re.sub(r"[\[\]]", "", marked)
    assert [text[start:end] for start, end, _ in find_mentions(text)] == re.findall(
        r"\[(.*?)]", marked
    )


@pytest.mark.parametrize("written", [str, str.title, str.upper])
@pytest.mark.parametrize("phrase", NAME_INTRO_PHRASES)
def test_detects_name_after_case_insensitive_intro_phrase(phrase, written):
    text = written(f"{phrase} Zebulon Quibble.")
    assert [text[start:end] for start, end, _ in find_mentions(text)] == written(
        "Zebulon Quibble"
    ).split()


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("zenobia", "[a-z]+a"),
        ("eufrasio", "[a-z]+o"),
        ("zmyslowska-quibble", "[a-z]+ska-[a-z]{7}"),
        ("василиса", "[а-я]+а"),
        ("выдумович", "[а-я]+вич"),
    ],
)
def test_unlisted_names_preserve_gendered_suffix(name, pattern):
    surrogate = draw(KEY, "other_name", name, 0)
    assert re.fullmatch(pattern, surrogate) and surrogate[:4] != name[:4]


def test_surrogates_preserve_format_checksums_and_identity(replaced):
    for kind in ("phone", "email", "card", "iban"):
        assert shape(replaced[kind]) == shape(TEXTS[kind])
    for kind in ("phone", "email", "card", "iban", "others"):
        assert set(replaced[kind].split("|")).isdisjoint(TEXTS[kind].split("|"))
    phones = [digits(phone)[-10:] for phone in replaced["phone"].split("|")]
    assert (
        replaced["phone"].startswith("+1 (")
        and phones[0] == phones[1] == phones[2] != phones[3]
    )
    assert len(set(replaced["email"].lower().split("|"))) == 1
    (card,) = set(map(digits, replaced["card"].split("|")))
    assert card[0] == "4" and luhn_remainder(card) == 0
    assert (
        replaced["iban"].startswith("DE")
        and iban_remainder(replaced["iban"].replace(" ", "")) == 1
    )


def test_surrogate_collisions_resolve_to_unique_values_not_in_input(spark):
    addresses = [".".join(octets) for octets in product("12", *["123456789"] * 3)]
    assert len({draw(KEY, "ipv4", address, 0) for address in addresses}) < len(
        addresses
    )
    surrogates = {
        row.text
        for row in replace_personal_data(
            documents(spark, enumerate(addresses * 2)), KEY
        ).collect()
    }
    assert len(surrogates) == len(addresses) and surrogates.isdisjoint(addresses)


def test_surrogates_are_deterministic_per_key():
    baseline, with_same_key, with_other_key = (
        draw(key, "phone", "2125550147", 0) for key in (KEY, KEY, b"another key")
    )
    assert baseline == with_same_key != with_other_key


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 of 2024-05-17",
        "Pi is 3.1415926535897932",
        "999.1.1.1",
        "Paul. Then New York",
        "a @ b",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert list(find_mentions(text)) == []


def test_edge_case_rows(spark):
    def make_rows(address):
        return [
            *make_edge_case_rows(),
            (1000, address),
            (1000, address),
            (None, address),
            (5, f"año {address}, " * 5000),
        ]

    replaced_df = replace_personal_data(documents(spark, make_rows("192.0.2.44")), KEY)
    assert_same_rows(
        replaced_df.drop("n_replaced"), make_rows(draw(KEY, "ipv4", "192.0.2.44", 0))
    )
    assert collect_rows(replace_personal_data(documents(spark, []), KEY)) == []


def test_replaces_all_pii_in_sample_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?<!\w)\d{16}(?!\w)|\d+(?:\.\d+){3}"
    )
    replaced_texts = dict(
        collect_rows(
            queries.personal_data_surrogates(spark, get_sample_dir()).select(
                "doc_id", "text"
            )
        )
    )
    for doc_id, text in load_sample_rows():
        assert not any(
            value in replaced_texts[doc_id] for value in pii_pattern.findall(text)
        )
        assert pii_pattern.sub("?", replaced_texts[doc_id]) == pii_pattern.sub(
            "?", text
        )
