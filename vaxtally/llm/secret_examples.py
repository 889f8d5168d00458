"""Synthetic training data for the secret tagger, so that no real secrets need to be stored.

Randomly generated credentials and hard negatives are inserted into corpus excerpts and small
configuration files. None of the values is real.
"""

import string
from collections.abc import Sequence
from random import Random

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"

# Config keys that typically hold credentials, and keys of ordinary settings.
_SECRET_KEY_NAMES = (
    "password passwd pwd pass passphrase secret client_secret secret_key token access_token "
    "auth api_key apikey private_key access_key credential credentials db_password"
).split()
_NON_SECRET_KEY_NAMES = (
    "name user username host port path timeout version region format encoding level title "
    "id email phone date url mode size language author token_type password_length key_file"
).split()

# Templates for any setting, and templates used only for credentials.
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "my {name} is {value}.",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "https://{word}:{value}@{word}.example.com/",
    "postgres://{word}:{value}@{word}:5432/{word}",
)
_BARE_VALUE_TEMPLATES = ("{value}", "{value}.", "{value},", '"{value}"', "({value})")

# Built-in prose in case the corpus has none. Some sentences mention secrets but contain none.
_SENTENCES = (
    "Please change your password regularly, and never share the token with anyone.",
    "The secret of good bread is patience. The key is a slow rise.",
    "A password is required (at least 12 characters), and the token is optional.",
    "She arrived on 3 March 2019, well-rested, and didn't leave until Friday!",
    "Call getUserName() or read HTTPServerError, then see Section 4.2 for UTF8 and base64.",
    "Internationalisation and misunderstandings are long words; NASA and UNESCO are not.",
    "Übermäßige Geschwindigkeit führt zu Unfällen. Où est la bibliothèque? ¿Qué pasó?",
    "Это обычное предложение. 这是一个普通的句子，没有任何秘密。",
)

_VALUE_PLACEHOLDER = "\0"


def make_examples(excerpts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` texts, each labelled with the character spans of its credentials."""
    rng = Random(seed)
    examples = []
    for i in range(count):
        if i % 5 == 0:
            fragments = []
            separator = "\n"
            n_insertions = rng.randint(1, 6)
        else:
            prose = rng.choice(excerpts if excerpts and i % 5 > 1 else _SENTENCES)
            fragments = [(word, "", "") for word in prose.split(" ")]
            separator, n_insertions = " ", rng.randint(0, 3)
        for _ in range(n_insertions):
            fragment = (
                _random_credential(rng)
                if rng.random() < 0.45
                else _random_hard_negative(rng)
            )
            fragments.insert(rng.randint(0, len(fragments)), fragment)

        text, spans = "", []
        for prefix, value, suffix in fragments:
            text += prefix
            if value:
                spans.append((len(text), len(text) + len(value)))
            text += value + suffix + separator
        examples.append((text, spans))
    return examples


def _random_credential(rng: Random) -> tuple[str, str, str]:
    """Generate a secret and its surrounding text as ``(prefix, value, suffix)``."""
    if rng.random() < 0.25:
        value = _random_password(rng)
        templates = _ASSIGNMENT_TEMPLATES + _CREDENTIAL_TEMPLATES
    else:
        value = _key(rng)
        templates = (
            _ASSIGNMENT_TEMPLATES + _CREDENTIAL_TEMPLATES + _BARE_VALUE_TEMPLATES
        )
    prefix, suffix = _render_random_template(
        rng, templates, _SECRET_KEY_NAMES, _VALUE_PLACEHOLDER
    ).split(_VALUE_PLACEHOLDER)
    return prefix, value, suffix


def _random_hard_negative(rng: Random) -> tuple[str, str, str]:
    def digits(count: int) -> str:
        return _random_string(rng, string.digits, count, count)

    word1, word2, word3 = (_random_word(rng) for _ in range(3))
    value = rng.choice(
        [
            word1,
            word1 + word2.title() + word3.title(),
            (word1 + rng.choice(["", "!", "_" + word2])).upper(),
            word1 + digits(rng.randint(1, 3)),
            digits(rng.randint(1, 19)),
            ".".join(digits(rng.randint(1, 3)) for _ in range(rng.randint(2, 4))),
            f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}",
            f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
            f"{word1}.{digits(2)}@{word2}{digits(1)}.example.org",
            f"https://{word1}.example.org/{word2}/{digits(4)}?page={digits(1)}",
            f"/{word1}/{word2}/{word3}_{digits(2)}.txt",
            "-".join(
                _random_string(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
            "#" + _random_string(rng, _HEX, 6, 6),
        ]
    )
    return (
        _render_random_template(
            rng,
            _ASSIGNMENT_TEMPLATES + 2 * _BARE_VALUE_TEMPLATES,
            _NON_SECRET_KEY_NAMES,
            value,
        ),
        "",
        "",
    )


def _key(rng: Random) -> str:
    prefix = _random_string(rng, string.ascii_lowercase, 2, 4) + rng.choice("_-")
    return rng.choice(
        [
            _random_string(rng, _HEX, 24, 64),
            _random_string(rng, _HEX.upper(), 24, 64),
            _random_string(rng, _ALPHANUMERIC, 18, 48),
            _random_string(rng, string.ascii_lowercase + string.digits, 20, 40),
            _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
            _random_string(rng, _ALPHANUMERIC + "+/", 22, 64)
            + rng.choice(["", "=", "=="]),
            prefix + _random_string(rng, _ALPHANUMERIC, 24, 40),
            prefix
            + _random_word(rng)
            + prefix[-1]
            + _random_string(rng, _ALPHANUMERIC, 24, 40),
            ".".join(
                _random_string(rng, _ALPHANUMERIC + "-_", 20, 50) for _ in range(3)
            ),
        ]
    )


def _random_password(rng: Random) -> str:
    if rng.random() < 0.5:
        return _random_string(rng, _ALPHANUMERIC, 8, 16)
    stem = rng.choice([str.lower, str.title])(_random_word(rng))
    return (
        stem
        + rng.choice(["", "", "_", "#", "!", "-"])
        + _random_string(rng, string.digits, 3, 5)
    )


def _render_random_template(
    rng: Random, templates: Sequence[str], names: Sequence[str], value: str
) -> str:
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(rng.choice(names))
    return rng.choice(templates).format(name=name, value=value, word=_random_word(rng))


def _random_word(rng: Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 3, 9)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
