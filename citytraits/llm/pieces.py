"""Pre-tokenization for byte-level BPE, using Unicode 16 character classes.

The reference encoder for the rank files uses Unicode 16. The ``regex`` module supports later versions and
would classify some characters as letters that the encoder treats as symbols, changing the splits and tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

# Matches contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or numbers after Unicode 16.0.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_FIRST_NEWER_CODE_POINT = int(_NEWER_CODE_POINTS[0], 16)
_UNASSIGNED_CODE_POINT = 0xFFFF


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that finds ``pattern`` matches, treating post-Unicode 16 letters and numbers as unassigned."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if (masked := _mask_newer_code_points(text)) is text:
            return compiled.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split


def _mask_newer_code_points(text: str) -> str:
    """Replace newer letters and numbers with an unassigned code point. Return the same object if there are none."""
    if text.isascii():
        return text
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if (
        code_points.max() < _FIRST_NEWER_CODE_POINT
        or not (is_newer := _newer_code_point_table()[code_points]).any()
    ):
        return text
    return (
        np.where(is_newer, _UNASSIGNED_CODE_POINT, code_points)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


@cache
def _newer_code_point_table() -> np.ndarray:
    table = np.zeros(0x110000, bool)
    for first, _, last in (span.partition("-") for span in _NEWER_CODE_POINTS):
        table[int(first, 16) : int(last or first, 16) + 1] = True
    return table
