"""Detect PII mentions in a single text."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import regex

from chattrail.llm.pii.names import (
    SCRIPT_AND_GENDER_BY_NAME,
    NAME_INTRO_PHRASES,
    SURNAME_PARTICLES,
    TITLES,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
NATIONAL_ID = "national_id"
IPV4 = "ipv4"
IPV6 = "ipv6"
# Surnames are indistinguishable from unlisted given names, so both are classified as OTHER_NAME.
GIVEN_NAME = "given_name"
OTHER_NAME = "other_name"

# For these kinds, mentions that differ only in their separators refer to the same entity.
GROUPED_KINDS = (PHONE, CARD, IBAN, NATIONAL_ID)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Capture groups are named after their PII kind. Country codes are outside the phone group, so they are preserved.
_NUMBER_PATTERN = regex.compile(
    rf"""(?<!\d)(?:
        \b(?P<iban>[A-Z]{{2}}\d\d(?:\ ?[A-Z\d]{{4}})(?:\ ?\d{{4}}){{2,6}}(?:\ ?\d{{1,3}})?)
      | \b(?P<ipv6>(?:[\dA-Fa-f]{{1,4}}:){{7}}[\dA-Fa-f]{{1,4}})
      | (?<!\d\.)(?P<ipv4>{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\.\d)
      | \+(?:\d{{1,3}}[ .-]|[17]|\d\d)(?P<phone>\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]\d{{4}}|\(?\d(?:\)?[ .-]?\d){{6,11}})
      | (?<!\d\.)(?P<card>\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}|\d{{15,16}})
      | (?P<national_id>\d{{3}}-\d\d-\d{{4}})
      | (?P<phone>(?:\(\d{{3}}\)\ ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})
    )(?!\d)""",
    regex.VERBOSE | regex.ASCII,
)
_DIGIT_PATTERN = regex.compile(r"[0-9]")
_EMAIL_PATTERN = regex.compile(
    r"(?<![\w.+-])[.+-]*+(\w[\w.+%-]*+@[\w-]++(?:\.[\w-]++)+)"
)
_NAME_PATTERN = r"\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)*+"
_CAPITALIZED_WORD_PATTERN = regex.compile(rf"\b{_NAME_PATTERN}\b")
# Up to three more words of a full name, each optionally preceded by initials or surname particles.
_NAME_CONTINUATION_PATTERN = regex.compile(
    rf"(?:(?: (?:\p{{Lu}}\.)++)*+(?: (?:{'|'.join(SURNAME_PARTICLES)})){{0,2}} (?!(?:{'|'.join(TITLES)})\b)({_NAME_PATTERN})\b){{1,3}}"
)
# Use full case folding, since "ß" uppercases to "SS".
_INTRODUCTION_PATTERN = regex.compile(rf"\b(?fi:{'|'.join(NAME_INTRO_PHRASES)})")
_LETTERS_PATTERN = regex.compile(r"\p{L}+")


class Mention(NamedTuple):
    """A PII span. ``start`` and ``end`` are code point offsets."""

    start: int
    end: int
    kind: str


def canonicalize_mention(kind: str, mention_text: str) -> str:
    """Return the canonical form shared by all mentions of the same entity."""
    return (
        "".join(filter(str.isalnum, mention_text)).lower()
        if kind in GROUPED_KINDS
        else mention_text.lower()
    )


def _extract_following_names(text: str, pos: int) -> list[str]:
    match = _NAME_CONTINUATION_PATTERN.match(text, pos)
    return match.captures(1) if match else []


def _infer_name_words(
    text: str, words: list["regex.Match"], emails: list["regex.Match"]
) -> Iterator[str]:
    """Yield the words of each name inferred from a title, an introduction, a known given name or an email address."""
    for phrase in _INTRODUCTION_PATTERN.finditer(text):
        yield from _extract_following_names(text, phrase.end())
    local_parts = (email[1].lower().partition("@")[0] for email in emails)
    email_name_pairs = {
        pair
        for local_part in local_parts
        for pair in pairwise(_LETTERS_PATTERN.findall(local_part))
    }
    email_first_names = {first for first, _ in email_name_pairs}
    for word in words:
        if word[0] in TITLES:
            yield from _extract_following_names(
                text, word.end() + text.startswith(".", word.end())
            )
        elif (
            name := word[0].lower()
        ) in SCRIPT_AND_GENDER_BY_NAME or name in email_first_names:
            following_names = _extract_following_names(text, word.end())
            if any(
                name in SCRIPT_AND_GENDER_BY_NAME
                or (name, other.lower()) in email_name_pairs
                for other in following_names
            ):
                yield from (name, *following_names)


def _find_name_mentions(text: str, emails: list["regex.Match"]) -> Iterator[Mention]:
    """Yield a mention for every capitalized occurrence of a word inferred to be a name anywhere in the text."""
    words = list(_CAPITALIZED_WORD_PATTERN.finditer(text))
    inferred_names = set(map(str.lower, _infer_name_words(text, words, emails)))
    for word in words if inferred_names else ():
        if (name := word[0].lower()) in inferred_names:
            yield Mention(
                *word.span(),
                GIVEN_NAME if name in SCRIPT_AND_GENDER_BY_NAME else OTHER_NAME,
            )


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions from left to right, resolving overlaps in favor of the leftmost, then longest, match."""
    emails = list(_EMAIL_PATTERN.finditer(text)) if "@" in text else []
    candidates = [
        *_find_name_mentions(text, emails),
        *(Mention(*email.span(1), EMAIL) for email in emails),
    ]
    if _DIGIT_PATTERN.search(text):
        candidates += (
            Mention(*match.span(match.lastgroup), match.lastgroup)
            for match in _NUMBER_PATTERN.finditer(text)
        )
    prev_end = 0
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if mention.start >= prev_end:
            prev_end = mention.end
            yield mention
