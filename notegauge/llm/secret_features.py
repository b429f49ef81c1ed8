"""Vectorized tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and ``_+/-``. A gap is the text between two tokens.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from notegauge.llm.words import odd_numbers

_FEATURE_BITS = 16
FEATURE_COUNT = 1 << _FEATURE_BITS

_LOWER_HEX, _LOWER, _UPPER_HEX, _UPPER, _DIGIT, _DASH, _SLASH, _WIDE = (
    1 << n for n in range(8)
)
_OTHER, _SPACE, _LINE_END, _EQUALS, _COLON, _QUOTE, _DOT, _AT = (
    1 << n for n in range(8, 16)
)
_CHARACTERS = {
    _LOWER_HEX: string.ascii_lowercase[:6],
    _LOWER: string.ascii_lowercase[6:],
    _UPPER_HEX: string.ascii_uppercase[:6],
    _UPPER: string.ascii_uppercase[6:],
    _DIGIT: string.digits,
    _DASH: "-_",
    _SLASH: "+/",
    _SPACE: " \t",
    _LINE_END: "\r\n",
    _EQUALS: "=",
    _COLON: ":",
    _QUOTE: "\"'`",
    _DOT: ".",
    _AT: "@",
}
_KINDS = {
    ord(char): char_class for char_class, chars in _CHARACTERS.items() for char in chars
}
_KIND_OF_BYTE = np.array(
    [_KINDS.get(b, _OTHER if b < 128 else _WIDE) for b in range(256)], "u2"
)
_LENGTH_BUCKETS = np.searchsorted(
    (3, 6, 8, 12, 16, 20, 24, 32, 40, 48, 64, 65), range(66), "right"
)
_SALTS = odd_numbers(16, seed=3).astype(np.uint32)[:, None]
# Ensures every token has a gap on both sides and keeps 4-byte prefix and suffix reads in bounds.
_PADDING = b"\n" * 4


class Tokens(NamedTuple):
    """Start and end byte offsets of each token, and its row of hashed feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def tokenize(text: bytes) -> Tokens:
    """Tokenize the text and compute hashed shape, context and file-type features for each token."""
    padded = _PADDING + text + _PADDING
    char_classes = _KIND_OF_BYTE.take(np.frombuffer(padded, np.uint8))
    in_token = char_classes < _OTHER
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    run_classes = np.bitwise_or.reduceat(char_classes, np.append(0, boundaries)).astype(
        np.uint32
    )
    gap_classes = run_classes[::2] >> 8
    token_classes = run_classes[1::2]
    gap_before = gap_classes[:-1]
    gap_after = gap_classes[1:]
    length_bucket = _LENGTH_BUCKETS.take(lengths, mode="clip").astype(np.uint32)
    shape = token_classes | length_bucket << 8
    coarse_shape = token_classes & (_DIGIT | _WIDE) | length_bucket // 3
    transition_rate = _char_class_transition_rate(char_classes, starts, ends)

    lowercased = padded.lower()
    unused_bits = (8 * np.maximum(4 - lengths, 0)).astype(np.uint32)
    prefix = _byte_4grams(padded)[starts] << unused_bits
    suffix = _byte_4grams(lowercased)[ends - 4] >> unused_bits
    prev_suffix = _lag(suffix, 1)
    second_prev_suffix = _lag(suffix, 2)
    file_type = _classify_file(lowercased, gap_classes)

    raw_features = [
        token_classes,
        shape,
        transition_rate | length_bucket << 8,
        transition_rate | token_classes << 8,
        prefix + coarse_shape,
        gap_before,
        gap_before | gap_after << 8,
        gap_before | coarse_shape << 8,
        prev_suffix,
        prev_suffix * 31 + gap_before,
        prev_suffix * 31 + coarse_shape,
        second_prev_suffix * 31 + coarse_shape,
        _lag(suffix, -1),
        _lag(shape, 1) | gap_before << 16,
        _lag(shape, -1) | gap_after << 16,
        coarse_shape | file_type << 8,
    ]
    hashes = (np.array(raw_features, np.uint32) + _SALTS) * _SALTS
    features = (hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.uint16).T
    return Tokens(starts - len(_PADDING), ends - len(_PADDING), features)


def _byte_4grams(data: bytes) -> np.ndarray:
    """Return the four bytes starting at each offset as a little-endian uint32."""
    return np.ndarray(len(data) - 3, "<u4", data, strides=1)


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    """Return each token's value from ``offset`` tokens earlier, or 0 if out of range."""
    padding = np.zeros(abs(offset), values.dtype)
    if offset > 0:
        return np.concatenate([padding, values])[: len(values)]
    return np.concatenate([values, padding])[-offset:]


def _char_class_transition_rate(
    char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's rate of digit/uppercase/other transitions, quantized to eighths."""
    coarse_classes = char_classes & _DIGIT | (char_classes & (_UPPER | _UPPER_HEX) > 0)
    transitions = np.flatnonzero(coarse_classes[1:] != coarse_classes[:-1])
    counts = np.searchsorted(transitions, ends - 1) - np.searchsorted(
        transitions, starts
    )
    return (8 * counts // (ends - starts)).astype(np.uint32)


def _classify_file(lowercased: bytes, gap_classes: np.ndarray) -> int:
    """Return bit flags: 2 if the file has a private key, 1 if it is assignment-heavy, like code."""
    num_assignments = np.count_nonzero(gap_classes & (_EQUALS | _COLON))
    return 2 * (b"private key-----" in lowercased) + int(
        num_assignments >= max(3, len(gap_classes) / 10)
    )
