"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

For tokenizers that drop white space, the ids of a text are the ids of its words
in a row, so each distinct word is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Entries that a worker keeps; beyond that it starts afresh.
CACHED_WORDS = 600_000
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Latin letters and signs that need no Unicode normalisation and lower-case one to one (all but U+0130).
_PLAIN = regex.compile(r"[!-~\xA1-\xAC\xAE-\u012F\u0131-\u024F]+")


def _byte_alphabet() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters stay, others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_ALPHABET = _byte_alphabet()


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            ids = self._merged(word.decode().lower())
        elif word[-1:] in b",." and word[:-1].isalpha():
            ids = self[word[:-1]] + self._piece(word[-1:].decode())
        else:
            ids = self._by_pieces(word.decode("utf-8", "replace"))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _by_pieces(self, text: str) -> bytes:
        if _PLAIN.fullmatch(text) and "<|" not in text:
            # Such words only need the vocabulary's merges, piece by piece.
            return b"".join([self._piece(p) for p in _PIECES.findall(text.lower())])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self._merged(piece if piece.isascii() else piece.encode().decode("latin-1").translate(_ALPHABET))
            if len(self.pieces) >= CACHED_WORDS:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])

    def encode(self, text: bytes, end_id: int | None = END_ID) -> bytes:
        """Ids of a whole text, then the end id."""
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        if b"<|" not in text:  # else it may hold a special token, which is told apart by case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split())) + end


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One table of word ids per worker and vocabulary file."""
    return WordIds(path)
