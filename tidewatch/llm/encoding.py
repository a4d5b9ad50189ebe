"""Token ids of whole texts, encoded with the tokenizers library.

The tokenizers used here split a text into words before they merge, and no
merge crosses a word.  Each worker therefore encodes a word once and looks it
up afterwards, which is several times faster than encoding every text anew.  The
rare text that holds the name of a special token is encoded as a whole: the
library takes such names out before it looks for words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

# White space as Unicode defines it; Python's own class has four more characters.
SPACE = r"\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word of plain letters is looked up without the stop or comma that ends it.
PLAIN = f"[{LETTERS}]+(?=[.,]?(?:[{SPACE}]|$))"
# Words with the one blank before them, or blanks that belong to no word.
SPACED_WORDS = f" ?{PLAIN}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# Words alone, for tokenizers that drop white space.
BARE_WORDS = f"{PLAIN}|[^{SPACE}]+"
MEMO_BYTES = 400_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """A word's ids as little-endian unsigned 32-bit integers, encoded at first use.

    Once half of ``MEMO_BYTES`` is full, the words become the older half, from
    which those that occur again return; the rest is forgotten at the next turn."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.names = [str(t.content).lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}
        self.room = MEMO_BYTES // 2

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def names_special(self, text: str) -> bool:
        low = text.lower()
        return any(name in low for name in self.names)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.encode(word)
        self.room -= 200 + 2 * len(word) + len(ids)
        if self.room < 0:
            self.older, self.room = dict(self), MEMO_BYTES // 2
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One memo per worker process and vocabulary; it lasts from task to task."""
    return WordIds(path)


def encode(texts: list[str | None], path: str, words: str) -> Iterator[bytes]:
    """The ids of each text; none for null."""
    split, memo = re.compile(words).findall, word_ids(path)
    for text in texts:
        text = text or ""
        yield memo.encode(text) if memo.names_special(text) else b"".join(map(memo.__getitem__, split(text)))
