"""Splitting texts by patterns with Unicode classes."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

#: The characters of Unicode's classes below U+0100: letters, numbers, white space.
LATIN = {"L": "A-Za-zªµºÀ-ÖØ-öø-ÿ", "N": "0-9²³¹¼-¾", "s": "\t-\r \x85\xa0"}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    r"""A function that finds all matches of a pattern with ``\p{L}``, ``\p{N}`` and ``\s`` in a text.

    Texts within Latin-1 take the standard library's engine, which is twice as fast but lacks these classes.
    """
    exact = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
    latin = re.sub(r"\[(\^?)((?:\\s|\\p\{[LN]\})+)\]|\\p\{([LN])\}|\\([sS])", _latin_class, pattern)
    quick = re.compile(latin).findall

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return exact(text)
        return quick(text)

    return split


def _latin_class(found: re.Match) -> str:
    if found[2]:
        return f"[{found[1]}{''.join(LATIN[name] for name in re.findall('[LNs]', found[2].replace('White_Space', 's')))}]"
    return f"[{LATIN[found[3]]}]" if found[3] else f"[{'^' * (found[4] == 'S')}{LATIN['s']}]"
