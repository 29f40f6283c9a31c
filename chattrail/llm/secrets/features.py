"""Regex patterns for candidate secrets and feature extraction for the random forest classifier.

A *finding* has a ``value``, the text ``before`` and ``after`` it, and the ``path`` of its document.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
)

FINDING_COLUMNS = ("path", "before", "value", "after")
CONTEXT_CHARS = 48

_SECRET_KEYWORD_PATTERN = "passw(?:or)?d|passphrase|pwd|secret|token|api[_ -]?key|(?:access|private|auth)[_ -]?key|credentials?"
_NON_SECRET_KEYWORD_PATTERN = "sha\\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|[_ .-]id|integrity|version|public|order"
_PLACEHOLDER_PATTERN = "example|sample|dummy|placeholder|changeme|redacted|your[_ -]|xxxx|\\*\\*\\*\\*|todo|123456"
# Key prefixes of widely used services.
_ISSUER_PREFIX_PATTERN = "A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_|eyJ|-----BEGIN"

# Words that are common in prose and identifiers.
DICTIONARY = (
    "access account admin and api app array auth back base book buffer build cache check class client code config "
    "connect context control count create current data date default delete dev document element env error event "
    "factory false field file find for form from get group handle header home http image index info input item key "
    "length line list load local log main manage map message method model module name new node none not null number "
    "object option order output page parse password path private process product project provider public query read "
    "release report request require resource response result secret server service session set size source start "
    "state static store stream string system table task test text the time token true type update user util value "
    "version view web window with work write"
).split()

_TOKEN_CHAR_PATTERN = "[\\w+/-]"
_ASSIGNMENT_PATTERN = "[\"']? {0,2}(?:=>|:=|[:=]) {0,2}[\"']?"
CANDIDATE_PATTERN = "(?<![A-Za-z0-9])(?:{})".format(
    "|".join(
        (
            # A PEM or ASCII-armored private key.
            "-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[\\w+/=\\s:,\\\\-]*?-----END [A-Z ]{0,40}-----)?",
            # A password embedded in a URL.
            "(?<=:)(?=[^\\s/@]{3,128}@)(?<=://[^\\s:/@]{1,64}:)[^\\s/@]+",
            # A value assigned to a name that contains a secret keyword.
            f"(?<=[:=>\"']|[:=> ] )(?=[^\\s\"'=>])(?<=(?i:{_SECRET_KEYWORD_PATTERN})\\w{{0,12}}{_ASSIGNMENT_PATTERN})[^\\s\"',;]{{6,}}+",
            # A long token with a digit, a case change or a known prefix, plus optional dotted segments and padding.
            f"(?={_TOKEN_CHAR_PATTERN}{{16}})(?<!{_TOKEN_CHAR_PATTERN})(?={_ISSUER_PREFIX_PATTERN}|{_TOKEN_CHAR_PATTERN}*?(?:\\d|[a-z][A-Z])){_TOKEN_CHAR_PATTERN}++"
            "(?:\\.[\\w-]{16,}+){0,2}(?:={1,2}(?![^\\s\"']|[\"']\\w))?",
        )
    )
)


def features(finding: Column) -> dict[str, Column]:
    """Return a finding's numeric feature columns, keyed by name. Null fields are treated as empty strings."""
    path, before, value, after = (
        coalesce(finding[name], lit("")) for name in FINDING_COLUMNS
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    feature_columns = {
        "length": length,
        "transitions": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        / length,
        "digit_share": match_ratio("[0-9]+"),
        "capital_share": match_ratio("[A-Z]+"),
        "hex_share": match_ratio("[0-9A-Fa-f]+"),
        "separator_share": match_ratio("[_/.-]+"),
        "distinct_characters": size(array_distinct(split(value, ""))),
        "dictionary_coverage": match_ratio(
            "|".join(sorted(DICTIONARY, key=len, reverse=True)), lower(value)
        ),
        "issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "placeholder": value.rlike(
            f"(?i){_PLACEHOLDER_PATTERN}|^(?:\\$[{{(]|[<{{\\[])|^[a-z_.]+[(\\[]"
        ),
        "sample_path": path.rlike(
            "(?i)test|example|fixture|docs?/|\\.md$|lock|\\.sum$"
        ),
        "settings_path": path.rlike(
            "(?i)\\.env|conf|settings|credential|secret|\\.(?:ya?ml|ini|properties|pem)$"
        ),
        "named_secret": before.rlike(
            f"(?i)(?:(?:{_SECRET_KEYWORD_PATTERN}|bearer)\\w*(?: is)?\\W*|://[^\\s:/@]+:)\\z"
        ),
        "named_harmless": concat(lit(" "), before).rlike(
            f"(?i)(?:{_NON_SECRET_KEYWORD_PATTERN})\\W*\\z"
        ),
        "secret_word_nearby": concat_ws(" ", before, after).rlike(
            f"(?i){_SECRET_KEYWORD_PATTERN}"
        ),
        "starts_address_or_call": after.rlike("^(?:\\(|\\.[a-z]{2,4}\\b|@[\\w-]+\\.)")
        & ~before.rlike(":\\z"),
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}
