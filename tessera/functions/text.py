"""Text helpers run inside Arrow-batched pandas UDFs: dictionary segmentation.

Segmentation scans a text left to right: the longest dictionary word starting
at the current position wins; otherwise a maximal run of ASCII letters and
digits is one token (tag ``m`` if all digits, else ``en``); white space is
skipped; any other code point is a one-character token tagged ``w``.  The
dictionary travels to executors once per task inside the UDF closure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import TypeVar

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

T_ = TypeVar("T_")

_RUN = re.compile("[0-9A-Za-z]+")
_WORD_ENDS = ""


def prefix_tree(words: Mapping[str, T_]) -> dict:
    """The words as nested dictionaries by character; the value of a word lies under the empty string."""
    root: dict = {}
    for word, value in words.items():
        node = root
        for ch in word:
            node = node.setdefault(ch, {})
        if word:
            node[_WORD_ENDS] = value
    return root


def longest_words(text: str, tree: dict) -> Iterator[tuple[int, int, T_ | None]]:
    """Cut a text into (start, end, value): the longest word of the tree at each place, else a run or a character.

    The tree is followed only as far as it matches, however long its longest word is.  What is no word has no value.
    """
    i, n = 0, len(text)
    while i < n:
        node, j, end, value = tree.get(text[i]), i + 1, i, None
        while node is not None:
            if _WORD_ENDS in node:
                end, value = j, node[_WORD_ENDS]
            node, j = node.get(text[j]) if j < n else None, j + 1
        if end == i:
            run = _RUN.match(text, i)
            end = run.end() if run else i + 1
        yield i, end, value
        i = end


def segment_text(text: str | None, tree: dict) -> list[tuple[str, str]]:
    """Longest-match segmentation of one text into (token, tag) pairs; the tree's values are tags."""
    out = []
    for start, end, tag in longest_words(text or "", tree):
        token = text[start:end]
        if tag is None:
            if token.isspace():
                continue
            tag = "w" if not _RUN.match(token) else "m" if token.isdigit() else "en"
        out.append((token, tag))
    return out


def make_term_finder(terms: Mapping[str, str | None]):
    """A pandas UDF mapping text to the terms of its dictionary words, in order; words without a term are dropped."""
    tree = prefix_tree({word: (term,) for word, term in terms.items()})

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[found[0] for _, _, found in longest_words(text, tree) if found and found[0] is not None]
                          if isinstance(text, str) else [] for text in texts])

    return find
