"""Token ids of texts, word by word.

The ``word_bpe_49k`` vocabulary drops white space, so no token reaches across it: the
ids of a text are the ids of its words, one after the other. Words repeat far more
often than texts do, so each word is encoded once and then looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"

# A run of Latin letters, then perhaps punctuation: two tokenizer words, without any
# character that the tokenizer's normalisation would change other than by case.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#|)]*)")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_symbols() -> dict[int, int]:
    """The vocabulary's symbol for each byte: itself if it prints, else the next one from 256."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return {b: 256 + k for k, b in enumerate(others)}


class WordTokenizer(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers.

    The first ``keep`` distinct words stay in memory, which bounds it; frequent words
    come early, and a later one is encoded again each time.
    """

    def __init__(self, path: str, keep: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keep = keep
        self.symbols = _byte_symbols()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = b"".join(i.to_bytes(4, "little") for i in ids)
        elif plain[2] or not word.islower():
            found = self[plain[1].lower()]
            if plain[2]:
                found += self._marks(plain[2])
        else:
            symbols = word.encode().decode("latin-1").translate(self.symbols)
            found = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(symbols))
        if len(self) < self.keep:
            self[word] = found
        return found

    @lru_cache(maxsize=10_000)
    def _marks(self, marks: str) -> bytes:
        ids = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    __hash__ = object.__hash__

    def words(self, text: str) -> list[str]:
        """The text cut at every blank, tab and line end; two breaks in a row give an empty word."""
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer gives them without added special tokens."""
        return b"".join(map(self.__getitem__, self.words(text)))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python process, shared by the tasks that run in it."""
    return WordTokenizer(path)
