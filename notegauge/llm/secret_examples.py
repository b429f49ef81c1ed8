"""Synthetic training data for the secret tagger: prose with fake credentials and hard negatives.

Real secrets should never be collected into a training set. The generated ones follow the published
formats of real credentials, and because they are injected, their offsets are known.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

_HEX = string.digits + "abcdef"
_CAPITALS = string.digits + string.ascii_uppercase
_ALPHANUMERIC = string.digits + string.ascii_letters
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# (prefix, alphabet, length) of keys that are identifiable by format alone.
_VENDOR_KEYS = (
    ("AKIA", _CAPITALS, 16),
    ("ASIA", _CAPITALS, 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("gho_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
)
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key "
    "client_secret auth_token accessToken secretKey db_pass credentials"
).split()
_NON_SECRET_NAMES = (
    "name user host port version path title id locale color timeout region format mode level "
    "author date url className encoding"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{} = '|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "--{}=|",
    "?{}=|&",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "the password is |",
    "use the key | to sign in",
    "postgres://admin:|@db.example.com",
)
_NON_SECRET_PHRASES = (
    "the password is required",
    "the secret of good writing",
    "a token of our appreciation",
    "reset your password yesterday",
    "the key difference",
    "password: ********",
    "token = None",
    "api_key = <your key>",
)
_FILLER_WORDS = "Please see the Getting Started notes and the documentation for more information".split()


def inject_secrets(
    context_words: Sequence[str], rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert secrets and hard negatives between the words; return the text and secret spans."""
    context_words = (
        context_words if context_words and rng.random() < 0.9 else _FILLER_WORDS
    )
    insert_index = rng.randint(0, len(context_words))
    separator = rng.choice(" \n")
    text = " ".join(context_words[:insert_index])
    secret_spans = []
    for _ in range(rng.choice((1, 1, 2, 5))):
        is_secret = rng.random() < 0.45
        template, value = (
            _generate_secret(rng)
            if is_secret
            else _generate_hard_negative(context_words, rng)
        )
        prefix, suffix = template.split("|")
        text += separator + prefix
        if is_secret:
            secret_spans.append((len(text), len(text) + len(value)))
        text += value + suffix
    return separator.join([text, " ".join(context_words[insert_index:])]), secret_spans


def _generate_string(alphabet: str, length: int, rng: random.Random) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_assignment(names: Sequence[str], rng: random.Random) -> str:
    apply_case = rng.choice((str, str, str.upper, str.capitalize))
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(apply_case(rng.choice(names)))


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    """Return a (template, secret) pair, where ``|`` in the template is the secret's placeholder."""
    is_assignment = rng.random() < 0.7
    template = (
        _generate_assignment(_SECRET_NAMES, rng)
        if is_assignment
        else rng.choice(_SECRET_TEMPLATES)
    )
    format_selector = rng.random()
    if format_selector < 0.3:
        prefix, alphabet, length = rng.choice(_VENDOR_KEYS)
        return rng.choice(("|", template)), prefix + _generate_string(
            alphabet, length, rng
        )
    if format_selector < 0.38:
        jwt_parts = [
            f"eyJ{_generate_string(_URL_SAFE, rng.randint(17, 90), rng)}"
            for _ in range(2)
        ]
        return rng.choice(("|", template)), ".".join(
            [*jwt_parts, _generate_string(_URL_SAFE, 43, rng)]
        )
    if format_selector < 0.45:
        pem_label = rng.choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY-----"
        line_widths = [rng.choice((64, 70))] * rng.randint(1, 4) + [rng.randint(8, 63)]
        body = "\n".join(_generate_string(_BASE64, width, rng) for width in line_widths)
        return f"-----BEGIN {pem_label}\n|\n-----END {pem_label}", body
    if format_selector < 0.6:
        word = rng.choice((str, str.capitalize))(
            _generate_string(string.ascii_lowercase, 7, rng)
        )
        return template, f"{word}{rng.randint(1, 9999)}"
    alphabet = rng.choice((_HEX, _HEX, _CAPITALS, _ALPHANUMERIC, _BASE64, _URL_SAFE))
    return template, _generate_string(
        alphabet, rng.choice((10, 12, 16, 20, 24, 32, 40, 48, 64)), rng
    )


def _generate_hard_negative(
    context_words: Sequence[str], rng: random.Random
) -> tuple[str, str]:
    """Return a (template, value) pair for a non-secret that looks technical or mentions secrets."""
    words = rng.choices(
        [*context_words, *_FILLER_WORDS, *_NON_SECRET_NAMES], k=rng.randint(2, 4)
    )
    values = (
        words[0],
        "_".join(words).upper(),
        "-".join(words),
        "".join(map(str.capitalize, words)),
        "/" + "/".join(words),
        "https://example.com/" + "/".join(words),
        f"{words[0]}.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.org",
        ".".join(str(rng.randint(0, 255)) for _ in words),
        _generate_string(string.digits, rng.randint(1, 19), rng),
        f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}",
        f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T10:15:00Z",
        "-".join(_generate_string(_HEX, length, rng) for length in (8, 4, 4, 4, 12)),
        "#" + _generate_string(_HEX, 6, rng),
        _generate_string(_HEX, rng.randint(7, 10), rng),
    )
    format_selector = rng.random()
    if format_selector < 0.15:
        return "|", rng.choice(_NON_SECRET_PHRASES)
    if format_selector < 0.3:
        # Usernames and model numbers look like passwords; only their context distinguishes them.
        values = [
            " ".join(f"{word.strip('.,')}{rng.randint(1, 99999)}" for word in words[1:])
        ]
    return rng.choice(("|", _generate_assignment(_NON_SECRET_NAMES, rng))), rng.choice(
        values
    )
