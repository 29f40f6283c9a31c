"""Synthetic labelled findings for bootstrapping the classifier until a team has labelled its own.

All values are randomly generated in the formats of credentials and common false positives. None is a real secret.
"""

import base64
import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from chattrail.llm.common.frames import create_literal_df
from chattrail.llm.secrets.features import CONTEXT_CHARS, DICTIONARY

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits
_SECRET_NAMES = (
    "password",
    "db_passwd",
    "pwd",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "secret",
    "SECRET_KEY",
)
_NON_SECRET_NAMES = (
    "sha256",
    "sha1",
    "md5",
    "checksum",
    "commit",
    "etag",
    "request_id",
    "uuid",
    "integrity",
    "order",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "{}='|'",
    "export {}=|",
    "--{} |",
    "the {} is |",
)
_ORDINARY_PATHS = (None, "", "web", "forum/thread", "src/main.py", "lib/client.js")
_SETTINGS_PATHS = (
    ".env",
    "config/production.yml",
    "app/settings.py",
    "deploy/credentials",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)


class _FindingGenerator(Random):
    def chars(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def encoded(self, *byte_lengths: int) -> str:
        return base64.b64encode(self.randbytes(self.choice(byte_lengths))).decode()

    def prose(self) -> str:
        words = (
            self.choice((self.choice(DICTIONARY), self.chars(ascii_lowercase, 2, 4, 7)))
            for _ in range(6)
        )
        return " ".join(list(words)[: self.randint(0, 6)])

    def issued_key(self) -> str:
        alphabet = self.choice((_BASE62, _HEX))
        return self.choice(
            (
                self.choice(("AKIA", "ASIA"))
                + self.chars(ascii_uppercase + self.choice(("", "234567", digits)), 16),
                self.choice(("ghp_", "gho_", "npm_", "hf_", "sk-"))
                + self.chars(alphabet, 34, 36, 48),
                self.choice(("sk_live_", "glpat-", "AIza"))
                + self.chars(_BASE62, 20, 24, 35),
                f"xoxb-{self.chars(digits, 12)}-{self.chars(digits, 12)}-{self.chars(_BASE62, 24)}",
                f"eyJ{self.chars(_BASE62, 33)}.eyJ{self.chars(_BASE62, 40, 90)}.{self.chars(_BASE62 + '_-', 43)}",
                "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
                    "PRIVATE KEY", self.encoded(48, 120)
                ),
            )
        )

    def random_token(self) -> str:
        hex_token = self.chars(
            self.choice((_HEX, _HEX, _HEX.upper())), *range(12, 34, 2), 40, 40, 64
        )
        return self.choice(
            (
                hex_token,
                hex_token,
                self.chars(_BASE62, 16, 20, 32, 40),
                self.encoded(18, 30, 32),
            )
        )

    def password(self) -> str:
        word = self.choice(
            (
                self.chars(ascii_lowercase, 5, 6, 8),
                self.chars(ascii_lowercase, 6, 9).title(),
            )
        )
        word_password = word + self.chars(digits, 1, 2, 4) + self.chars("!#%", 0, 1)
        return self.choice(
            (
                word_password,
                self.chars(_BASE62 + "!#%&*", 8, 10, 12, 16),
                self.chars(_BASE62.lower(), 8, 14),
            )
        )

    def identifier(self) -> str:
        words = self.sample(DICTIONARY, self.randint(2, 5))
        suffix = self.chars(digits, 0, 1, 2, 4)
        delimited = self.choice("_-/.").join(words)
        return (
            self.choice(
                (
                    words[0] + "".join(map(str.title, words[1:])),
                    delimited,
                    "_".join(words).upper(),
                )
            )
            + suffix
        )

    def placeholder(self) -> str:
        name = self.choice(_SECRET_NAMES)
        placeholders = (
            f"your_{name}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"{{{{{name}}}}}",
            "os.environ[",
            "getenv(",
        )
        masked = self.choice(("", "ghp_", "sk-", "AKIA")) + self.choice(
            "xX*"
        ) * self.randint(8, 32)
        return self.choice(
            (
                *placeholders,
                masked,
                masked,
                "changeme",
                "AKIA" + self.chars(ascii_uppercase, 9) + "EXAMPLE",
            )
        )

    def look_alike(self) -> str:
        long_word = (
            self.chars(ascii_lowercase, 6, 12)
            + self.chars(ascii_lowercase, 10, 14).title()
        )
        dated_slug = f"{self.chars(ascii_lowercase, 4, 9)}-{self.randint(1990, 2030)}-{self.chars(digits, 2)}-report"
        digit_groups = "-".join(
            self.chars(digits, 3, 4) for _ in range(self.randint(4, 5))
        )
        numbered_name = self.chars(ascii_lowercase, 4, 14, 20) + self.chars(
            digits, 2, 16
        )
        uuid_str = str(uuid.UUID(int=self.getrandbits(128)))
        digest = self.chars(_HEX, 32, 40, 64)
        return self.choice(
            (
                long_word,
                dated_slug,
                digit_groups,
                numbered_name,
                uuid_str,
                digest,
                self.chars(digits, 16, 16, 19),
            )
        )

    def finding(self) -> tuple[str | None, str, str, str, bool]:
        secret_template, non_secret_template = (
            self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(names))
            for names in (_SECRET_NAMES, _NON_SECRET_NAMES)
        )
        # Each option is (label, value generator, context template); "|" marks the position of the value.
        is_secret, generate_value, context_template = self.choice(
            (
                (True, self.issued_key, "|"),
                (
                    True,
                    self.issued_key,
                    self.choice(("|", secret_template, "access_key_id = |")),
                ),
                (True, self.random_token, secret_template),
                (
                    True,
                    self.random_token,
                    self.choice((secret_template, "Authorization: Bearer |")),
                ),
                (
                    True,
                    self.password,
                    self.choice((secret_template, "postgres://admin:|@db.example.com")),
                ),
                (True, lambda: self.chars(_BASE62, 32, 40, 48), "|"),
                (False, self.random_token, non_secret_template.replace(" is ", " ")),
                (False, self.placeholder, secret_template),
                (
                    False,
                    self.identifier,
                    self.choice(("|", "|(", "|.html", secret_template)),
                ),
                (False, self.look_alike, "|"),
                (
                    False,
                    self.look_alike,
                    self.choice(("|", "|@example.com", non_secret_template)),
                ),
            )
        )
        before, after = context_template.split("|")
        path = self.choice(
            _ORDINARY_PATHS * 3
            + _SETTINGS_PATHS * (1 + is_secret)
            + _SAMPLE_PATHS * (2 - is_secret)
        )
        before = self.prose() + self.choice(" \n") + before
        after = after + self.choice(" \n") + self.prose()
        return (
            path,
            before[-CONTEXT_CHARS:],
            generate_value(),
            after[:CONTEXT_CHARS],
            is_secret,
        )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings matching ``FINDINGS_SCHEMA``, about half of which are secrets."""
    generator = _FindingGenerator(seed)
    return create_literal_df(
        spark, (generator.finding() for _ in range(count)), FINDINGS_SCHEMA
    )
