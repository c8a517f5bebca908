"""Pre-tokenization for byte-pair encoding (BPE).

Normalisation and splitting are delegated to the ``tokenizers`` library, so its Unicode tables
define what counts as a letter. Library calls are slow, so results are cached per letter and whole
words are only passed to it when they contain more than letters.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_PUNCTUATION = "!,.:;?"
_PLAIN_WORD = re.compile(rf"( ?[^\W\d_]+)([{_PUNCTUATION}]?)")
_NOT_PLAIN = chr(0xFFFF)
# A supported tokenizer must produce the same pre-tokens for this text whole and word by word.
_PROBE = "It's  a\n\n camelCase. , 12 3   é \t x !\r\n y.\nÉté,\n\nz\n1 ok? "


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the data can be split without breaking a pre-token.

    Boundaries fall between texts, before whitespace that follows a visible character, after a
    single line feed, and before a word's leading space.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
    follows_visible = (data[separators - 1] > 0x20) & (data[separators - 1] < 0x7F)
    precedes_word = _IS_ALPHANUMERIC[data[separators + 1]]
    is_space = data[separators] == 0x20
    is_boundary[separators[follows_visible | precedes_word & is_space]] = True
    is_boundary[separators[follows_visible & precedes_word & ~is_space] + 1] = True
    return np.flatnonzero(is_boundary)


class PreTokenizer:
    """Applies the normaliser and pre-tokenizer from a tokenizer's JSON definition."""

    def __init__(self, spec: dict) -> None:
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.around_markers = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        empty_model = spec["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"added_tokens": [], "model": empty_model})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = _SymbolCache(self._ask_library)
        self._stops = {
            suffix: self._ask_library(suffix) for suffix in ["", *_PUNCTUATION]
        }

        probe = _PROBE.encode()
        bounds = find_word_boundaries(
            np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
        )
        by_word = [
            token
            for a, b in pairwise(bounds)
            for token in self.split(probe[a:b].decode())
        ]
        if by_word != self._ask_library(_PROBE):
            raise ValueError(
                "the tokenizer must split at white space and punctuation, not in words"
            )

    def split(self, word: str) -> list[str]:
        """Split a word containing no added tokens into pre-tokens, one character per symbol."""
        plain_match = _PLAIN_WORD.fullmatch(word)
        if plain_match and unicodedata.is_normalized("NFKC", word):
            symbols = plain_match[1].translate(self._spellings)
            if _NOT_PLAIN not in symbols:
                return [symbols, *self._stops[plain_match[2]]]
        return self._ask_library(word)

    def _ask_library(self, text: str) -> list[str]:
        return [token for token, _ in self._pre_tokenize(self._normalize(text))]


class _SymbolCache(dict):
    """Lazily populated mapping from a letter's code point to its symbols inside a word."""

    def __init__(self, pre_tokenize: Callable[[str], list[str]]) -> None:
        self._ask_library = pre_tokenize
        tokens = pre_tokenize(" q")
        self[0x20] = tokens[0][:-1] if len(tokens) == 1 else _NOT_PLAIN

    def __missing__(self, code_point: int) -> str:
        tokens = self._ask_library(f"q{chr(code_point)}q")
        match = len(tokens) == 1 and re.fullmatch("q(.+)q", tokens[0])
        self[code_point] = match[1] if match else _NOT_PLAIN
        return self[code_point]
