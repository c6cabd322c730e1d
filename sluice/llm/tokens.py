"""Token ids of whole texts with a public tokenizer file, one worker process at a time.

Byte-pair encoding never merges across the pieces that a tokenizer's split
pattern cuts a text into.  A text is therefore cut where every such pattern
cuts, each distinct piece is encoded once, and its ids are kept in a bounded
cache.  Repeated words, most of any text, then cost one dictionary lookup.
Tokens that stand outside the merges, such as <|endoftext|>, may lie across
pieces: a text that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Characters that split patterns call white space (Unicode White_Space).
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: ASCII signs but the apostrophe, which may open a contraction.
_SIGN = r"!-&(-/:-@\[-`{-~"
#: Letters up to a sign or blank, signs up to a letter or blank, or whatever else stands between blanks.
_UNITS = (f"[{_LETTER}]+(?=[{_SIGN}{_BLANK}]|\\Z)", f"[{_SIGN}]+(?=[{_LETTER}{_BLANK}]|\\Z)", f"[^{_BLANK}]+")
#: For tokenizers that keep white space: a unit with the one space before it, or a run of blanks without the last.
_SPACED = re.compile("|".join(f" ?{unit}" for unit in _UNITS) + f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: For tokenizers that drop white space.
_WORD = re.compile("|".join(_UNITS))

#: Distinct pieces kept by a worker, about 150 MB of them, as they stay when it goes on to other jobs; a full cache is emptied.
CACHE_PIECES = 1_000_000

_encoders: dict[str, "Encoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        kept = self._tokenizer.encode("a  b", add_special_tokens=False)
        bare = self._tokenizer.encode("a b", add_special_tokens=False)
        self._pieces = (_WORD if kept.ids == bare.ids else _SPACED).findall
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._cache: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        pieces = self._pieces(text)
        try:
            return b"".join(map(self._cache.__getitem__, pieces))
        except KeyError:
            self._learn(pieces)
            return b"".join(map(self._cache.__getitem__, pieces))

    def _learn(self, pieces: list[str]) -> None:
        if len(self._cache) > CACHE_PIECES:
            self._cache.clear()
        new = list({piece for piece in pieces if piece not in self._cache})
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            for piece, found in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._cache[piece] = np.array(found.ids, dtype="<u4").tobytes()


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; loaded once, and its cache lasts from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
