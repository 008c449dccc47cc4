"""Token ids of whole texts, with the work of repeated words done once per Python worker.

A tokenizer that drops white space and never merges across it gives a text the ids of its words in
turn, so ids are remembered per word.  Words outside plain Latin script, and those that hold a
special token's name, go through the full tokenizer.
"""

from __future__ import annotations

import os
from array import array

import regex
from tokenizers import Tokenizer

CACHE_WORDS = 150_000
MET_SLOTS = 1 << 21
SIMPLE = regex.compile("[!-~¡-¬®-į]+")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others follow from code point 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(hidden)}


LETTERS = _byte_letters()


class _Recent(dict):
    """A memory of about twice `size` entries that forgets what was not used lately."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= 40 and self.keeps(key):
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value

    def find(self, key: str) -> bytes:
        raise NotImplementedError

    def keeps(self, key: str) -> bool:
        return True


class _PieceIds(_Recent):
    """Ids of lower-case pieces, which hold nothing that the vocabulary's merges stop at."""

    def __init__(self, model, size: int):
        super().__init__(size)
        self.model = model

    def find(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else (
            piece.encode().decode("latin-1").translate(LETTERS))
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()


class WordIds(_Recent):
    """Ids of single words as little-endian 32-bit integers; missing words are encoded.

    A word is remembered from its second use on, so the many that occur once take no room here.
    """

    def __init__(self, definition: str):
        super().__init__(CACHE_WORDS)
        self.met = bytearray(MET_SLOTS)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = _PieceIds(self.tokenizer.model, CACHE_WORDS)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def find(self, word: str) -> bytes:
        if not word:
            return b""
        if word.isascii() or max(word) < "\u0130":
            if word.isalpha():
                return self.pieces[word.lower()]
            if word[-1] in ".," and word[:-1].isalpha():
                return self.pieces[word[:-1].lower()] + self.pieces[word[-1]]
        if SIMPLE.fullmatch(word) and not any(s in word for s in self.special):
            return b"".join([self.pieces[p] for p in PIECES.findall(word.lower())])
        found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def keeps(self, word: str) -> bool:
        slot = hash(word) % MET_SLOTS
        met, self.met[slot] = self.met[slot], 1
        return met == 1

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_LOADED: dict[int, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """The encoder for a tokenizer definition (its JSON text), shared by a worker's tasks."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
