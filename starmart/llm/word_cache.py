"""Tokenize texts word by word, each distinct word once.

Byte-level tokenizers that split by the usual pattern never join text across a
single space between two visible characters: such a space starts a new piece.  A
text's tokens are therefore those of its space-led words in a row, and words
repeat so much that most are found in a cache.  The same holds for a single line
break between two visible characters, which leads the word after it.  Texts with any
other white space beside a space are left to the caller's way for whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

# White space at either end of a text or beside a space.
_WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}]"
_BESIDE_SPACE = rf"\A{_WHITE}|{_WHITE}\z| {_WHITE}|{_WHITE} "
# A line break between two visible characters; it comes first in the pattern, as that is quick to search for.
_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")


class WordCache(Generic[T]):
    """What a function gives for each word.

    Once more than ``limit`` words are held, only those of the texts at hand stay, which frequent words are among.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[T]], limit: int = 400_000):
        self.compute = compute
        self.limit = limit
        self.first: dict[str, T] = {}
        self.later: dict[str, T] = {}

    def split(self, texts: list[str]) -> list[tuple[T, list[T]] | None]:
        """For each text its first word's value and those of the others, or None if words cannot stand alone."""
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), _BESIDE_SPACE).to_pylist()
        found = iter(self._values([_BREAK.sub(" \n", text) for text, one in zip(texts, whole, strict=True) if text and not one]))
        return [next(found) if text and not one else None for text, one in zip(texts, whole, strict=True)]

    def _values(self, texts: list[str]) -> list[tuple[T, list[T]]]:
        """The values of words that are parted by single spaces; each distinct word of all texts is looked up once."""
        if not texts:
            return []
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = words.offsets.to_numpy()
        starts, others = words.values.take(pa.array(bounds[:-1])).to_pylist(), np.ones(bounds[-1], bool)
        others[bounds[:-1]] = False
        coded = words.values.filter(pa.array(others)).dictionary_encode()
        # Through numpy, as Arrow makes Python texts one by one, which takes longer than to look them up.
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.first) + len(self.later) > self.limit:
            self.first = {word: self.first[word] for word in starts if word in self.first}
            self.later = {word: self.later[word] for word in distinct if word in self.later}
        heads, value = self._known(self.first, starts, ""), self._known(self.later, distinct, " ").__getitem__
        places, ends = coded.indices.to_numpy().tolist(), (bounds - np.arange(len(bounds))).tolist()
        return [(head, list(map(value, places[start:end]))) for head, start, end in zip(heads, ends, ends[1:], strict=False)]

    def _known(self, known: dict[str, T], words: list[str], lead: str) -> list[T]:
        """The value of each word, from ``known`` or else computed and kept there."""
        values = list(map(known.get, words))
        missing = [place for place, value in enumerate(values) if value is None]
        new = list(dict.fromkeys(words[place] for place in missing))
        broken = [word for word in new if word[0] == "\n"]
        spaced = [word for word in new if word[0] != "\n"]
        known.update(zip(broken, self.compute(broken), strict=True))
        known.update(zip(spaced, self.compute([lead + word for word in spaced]), strict=True))
        for place in missing:
            values[place] = known[words[place]]
        return values
