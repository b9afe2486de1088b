"""Split texts by a pattern of letters and numbers exactly as the tokenizer libraries do.

The ``regex`` module knows letters and numbers of a newer Unicode version than those libraries, which take them for
other signs. The difference is found by asking one of the libraries, so it stays right when any of them is updated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Regex, pre_tokenizers


@lru_cache(maxsize=1)
def newer_signs() -> frozenset[str]:
    """Letters and numbers that ``regex`` knows and the libraries don't."""
    known = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    left = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]"), "removed").pre_tokenize_str(known)
    return frozenset("".join(part for part, _ in left))


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of ``pattern`` in a text, with ``\\p{L}`` and ``\\p{N}`` as the libraries understand them."""
    usual = regex.compile(pattern).findall
    newer = newer_signs()
    without = f"--[{''.join(map(regex.escape, sorted(newer)))}]]"
    strict = regex.compile("(?V1)" + pattern.replace(r"\p{L}", r"[\p{L}" + without).replace(r"\p{N}", r"[\p{N}" + without)).findall if newer else usual

    def split(text: str) -> list[str]:
        if text.isascii():
            return usual(text)
        try:
            text.encode("latin-1")          # the quickest way to see that all signs are old ones
        except UnicodeEncodeError:
            if not newer.isdisjoint(text):
                return strict(text)
        return usual(text)

    return split
