"""Token ids of whole texts, encoded word by word.

For tokenizers that never form a token across white space, the ids of a text
are those of its words in a row.  Words repeat, so each worker encodes a word
once and keeps its ids.  Words without the signs after them ("end", "end.",
"end),") repeat even more, so the two parts are encoded apart where the
tokenizer splits there too.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

KEPT_WORDS = 1 << 19    # words a worker remembers before it starts afresh

# Letters of ASCII and Latin-1, and the ASCII signs and digits that may follow
# them; an apostrophe can belong to letters after it ("it's").
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(
    c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
SIGNS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalpha() and c != "'")
LETTERS_AND_SIGNS = re.compile(f"([{LETTERS}]*)([{re.escape(SIGNS)}]*)")


def letter_forms(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the tokenizer's model receives for each of ``LETTERS``.

    None if the tokenizer changes letters by their neighbours, doesn't split
    between letters and signs, or has a token of its own for some of them.
    """
    def pieces(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(LETTERS_AND_SIGNS.fullmatch(token.content) for token in added):
        return None
    forms = {ord(letter): "".join(pieces(letter)) for letter in LETTERS}
    apart = all(len(found := pieces(f"a{sign}a")) > 2 and found[0] == found[-1] == forms[ord("a")] for sign in SIGNS)
    return forms if apart and pieces(LETTERS) == [LETTERS.translate(forms)] else None


class WordEncoder(dict):
    """Maps a UTF-8 word to its number; the ids of word ``i`` are
    ``ids[ends[i]:ends[i + 1]]``."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.forms = self.tokenizer.model, letter_forms(self.tokenizer)
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        self.ids.extend(self._new_ids(word.decode()))
        self.ends.append(len(self.ids))
        self[word] = number = len(self.ends) - 2
        return number

    def _new_ids(self, word: str) -> Iterable[int]:
        parts = self.forms and LETTERS_AND_SIGNS.fullmatch(word)
        letters, signs = parts.groups() if parts else ("", word)
        if not letters:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not signs:
            return [token.id for token in self.model.tokenize(letters.translate(self.forms))]
        first, second = self[letters.encode()], self[signs.encode()]
        return (self.ids[self.ends[first]:self.ends[first + 1]] + self.ids[self.ends[second]:self.ends[second + 1]])

    def _numbers(self, text: bytes) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.ids, self.ends = array("I"), array("q", [0])
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a text."""
        numbers = self._numbers(text)
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return ids[shift + np.arange(len(shift))]

    def count(self, text: bytes) -> int:
        """Number of tokens of a text."""
        numbers = self._numbers(text)
        ends = np.frombuffer(self.ends, np.int64)
        return int((ends[numbers + 1] - ends[numbers]).sum())


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def check_word_level(tokenizer_json: str, texts: Iterable[str]) -> None:
    """Raise if encoding by words changes the ids of any of ``texts``."""
    whole, by_word = Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)
    for text in texts:
        if whole.encode(text, add_special_tokens=False).ids != by_word.encode(text.encode()).tolist():
            raise ValueError("this tokenizer forms tokens across white space")
