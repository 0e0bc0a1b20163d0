"""Counts that describe whole texts, for many texts at once."""

from __future__ import annotations

import numpy as np

from tessera.llm.words import mix, split_words

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_lower", "n_digits", "n_marks", "n_wide", "n_exclaims")

_KIND = np.zeros((256, 7), bool)
_KIND[list(SYMBOLS), 0] = True
_KIND[65:91, 1] = True
_KIND[97:123, 2] = True
_KIND[48:58, 3] = True
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()], 4] = True
_KIND[192:, 5] = True
_KIND[33, 6] = True


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Distinct hashes of each text."""
    keys, first = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text.

    word_chars counts the code points in words; n_dup_lines the lines with a word that equal an earlier
    line; n_repeat_words the words inside runs of ``WINDOW`` words that occur twice or more in the text.
    """
    n = len(texts)
    words = split_words(texts, lower=False)
    buffer, at = words.buffer, words.text_starts

    def totals(flags: np.ndarray) -> np.ndarray:
        running = np.concatenate(([0], np.cumsum(flags)))
        return running[at[1:] - 1] - running[at[:-1]]

    out = {"n_words": np.diff(words.first)}
    blank = ((buffer >= 9) & (buffer <= 13)) | (buffer == 32)
    out["word_chars"] = totals(~blank & ((buffer & 0xC0) != 0x80))
    for i, name in enumerate(("n_symbols", "n_upper", "n_lower", "n_digits", "n_marks", "n_wide", "n_exclaims")):
        out[name] = totals(_KIND[buffer, i])

    owner = np.repeat(np.arange(n), out["n_words"])
    out["n_distinct_words"] = _distinct(owner, words.hashes, n)

    # Lines: from a text's start or behind a line feed, to the next line feed or the text's end.
    feeds = np.flatnonzero(buffer == 10)
    starts = np.sort(np.concatenate((at[:-1], feeds + 1)))
    ends = np.sort(np.concatenate((feeds, at[1:] - 1)))
    of_line = np.searchsorted(at, starts, "right") - 1
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, of_line = starts[with_word], ends[with_word], of_line[with_word]
    out["n_lines"] = np.bincount(of_line, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - _distinct(of_line, words.spans(starts, ends), n)

    runs, first = words.runs(WINDOW)
    keys = mix(runs + mix(owner[first].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, first[repeated], 1)
    np.add.at(cover, first[repeated] + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=n)
    return {name: out[name].astype(np.int64) for name in COUNTS}
