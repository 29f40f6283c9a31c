"""Generate surrogates deterministically from a secret key, the entity and the attempt number."""

import hashlib
import hmac
import re
from collections.abc import Sequence
from string import digits

from chattrail.llm.pii.detect import (
    CARD,
    EMAIL,
    GIVEN_NAME,
    GROUPED_KINDS,
    IBAN,
    IPV4,
    IPV6,
    OTHER_NAME,
)
from chattrail.llm.pii.names import (
    SCRIPT_AND_GENDER_BY_NAME,
    GIVEN_NAMES,
    LETTERS_BY_SCRIPT,
    get_gendered_suffix,
    detect_script,
)

# After this many collisions, treat the format's value space as saturated and allow longer surrogates.
_ATTEMPTS_PER_LENGTH = 4


class _KeyedRandom:
    """Keyed pseudorandom generator whose output is indistinguishable from random without the key."""

    def __init__(self, key: bytes, context: str) -> None:
        self._seed = hmac.digest(key, context.encode(), "sha256")
        self._made = 0

    def pick(self, options: Sequence):
        self._made += 1
        digest = hashlib.blake2b(
            self._made.to_bytes(8), key=self._seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    def word(self, script: str, length: int) -> str:
        return "".join(
            self.pick(LETTERS_BY_SCRIPT[script][i % 2]) for i in range(length)
        )

    def like(self, text: str, extra_length: int = 0) -> str:
        """Randomize each run of letters or digits and extend it by ``extra_length``, keeping script and punctuation."""

        def randomize_run(match: re.Match) -> str:
            length = len(match[0]) + extra_length
            return (
                "".join(self.pick(digits) for _ in range(length))
                if match[1]
                else self.word(detect_script(match[0]), length)
            )

        return re.sub(r"(\d+)|[^\W\d_]+", randomize_run, text)


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_remainder(number: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in number[4:] + number[:4]))
        % 97
    )


def _substitute_given_name(key: bytes, name: str) -> str:
    """Map a name one-to-one to another of the same script and gender, using a keyed cyclic permutation."""
    shuffled_names = sorted(
        GIVEN_NAMES[SCRIPT_AND_GENDER_BY_NAME[name]],
        key=lambda n: hmac.digest(key, n.encode(), "sha256"),
    )
    return shuffled_names[shuffled_names.index(name) - 1]


def _generate_synthetic_name(rng: _KeyedRandom, name: str, extra_length: int) -> str:
    """Generate a pronounceable name with the same script, hyphens and gendered suffixes as ``name``."""

    def generate_name_part(match: re.Match) -> str:
        suffix = get_gendered_suffix(match[0])
        stem_length = max(len(match[0]) - len(suffix), 3) + 2 * extra_length
        return (
            rng.word(detect_script(match[0]), stem_length | 1) + suffix
            if suffix
            else rng.like(match[0], extra_length)
        )

    return re.sub(r"\w+", generate_name_part, name)


def draw(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """Generate a canonical surrogate with the same kind, script, gender and format as the canonical ``entity``."""
    rng = _KeyedRandom(key, f"{kind}/{attempt}/{entity}")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind == GIVEN_NAME:
        return _substitute_given_name(key, entity)
    if kind == OTHER_NAME:
        return _generate_synthetic_name(rng, entity, extra_length)
    if kind == EMAIL:
        address, _, tld = entity.rpartition(".")
        return f"{rng.like(address, extra_length)}.{tld}"
    if kind == IPV4:
        octet_ranges = (range(1, 10), range(10, 100), range(100, 255))
        return ".".join(
            str(rng.pick(range(256) if extra_length else octet_ranges[len(octet) - 1]))
            for octet in entity.split(".")
        )
    if kind == IPV6:
        return re.sub(r"\w", lambda _: rng.pick("0123456789abcdef"), entity)
    if kind == CARD:
        payload = entity[0] + rng.like(entity[1:-1])
        return (
            f"{payload}{(luhn_remainder(entity) - luhn_remainder(payload + '0')) % 10}"
        )
    if kind == IBAN:
        account = rng.like(entity[4:])
        return (
            f"{entity[:2]}{98 - iban_remainder(f'{entity[:2]}00{account}'):02}{account}"
        )
    return rng.like(entity, extra_length)


def dress(kind: str, written: str, surrogate: str) -> str:
    """Format a canonical surrogate to match the separators and case of the original mention ``written``."""
    if kind in GROUPED_KINDS:
        surrogate_chars = iter(surrogate)
        surrogate = "".join(
            next(surrogate_chars) if char.isalnum() else char for char in written
        ) + "".join(surrogate_chars)
    if written.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in (GIVEN_NAME, OTHER_NAME) else surrogate
