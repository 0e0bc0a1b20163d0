"""Token ids of whole texts, encoding each distinct word once.

Byte-pair tokenizers never merge across the start of a word, so the ids of a text are those of its
pieces in a row.  A piece is a word with the blank before it, or a run of white space; the pieces
follow the split rule of byte-level tokenizers.
"""

from __future__ import annotations

import os
import re
from array import array

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
MARKS = ".,!?;:*$%&#|"
CACHED_PIECES = 500_000
PROBES = ("token", " token", "Straße", " élève", "ÀB", "中文", " ъ")

#: Byte-level vocabularies write a byte as itself if it is printable, else as the next character from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder(dict):
    """Maps pieces of text to their token ids, 4 bytes each, and keeps those seen last.

    Letters before punctuation are looked up apart from it.  Words of letters only go straight to the
    tokenizer's model if that gives the ids of the full encoding for all ``PROBES``.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.older: dict[str, bytes] = {}
        whole = self._whole
        self.drops_white = not whole(" \n\t") and all(whole(f" {p}\n") == whole(p) for p in PROBES)
        self.folds_case = whole("Ab CD") == whole("ab cd")
        self.direct = all(self._word(p) == whole(p) for p in PROBES)

    def _whole(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _is_word(self, piece: str) -> bool:
        """Whether only letters are left of it, also once it is normalised."""
        if self.normalizer is not None and not piece.isascii():
            piece = piece + self.normalizer.normalize_str(piece).strip()
        return piece.removeprefix(" ").isalpha()

    def _word(self, piece: str) -> bytes:
        if self.normalizer is not None and not (self.folds_case and piece.isascii() and piece.islower()):
            piece = self.normalizer.normalize_str(piece)
        if self.drops_white:
            piece = piece.strip()
        letters = piece.encode().decode("latin-1").translate(_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            core = piece.rstrip(MARKS)
            if not self._is_word(core):
                found = self._whole(piece)
            elif len(core) < len(piece):
                found = self[core] + self[piece[len(core):]]
            else:
                found = self._word(piece) if self.direct else self._whole(piece)
        self[piece] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        out = []
        for text in texts:
            if self.folds_case and text.isascii():
                text = text.lower()
            # str.split takes four control characters for white space that tokenizers keep.
            split = text.split() if self.drops_white and not SEPARATORS.search(text) else PIECES.findall(text)
            out.append(b"".join(map(self.__getitem__, split)))
        return out


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
