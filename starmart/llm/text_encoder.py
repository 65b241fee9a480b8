"""Token ids of whole texts, exactly as a tokenizer file gives them."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.word_cache import WordCache


# How byte-level vocabularies write a space and a line break.
_LEADS = {" ": "\u0120", "\n": "\u010a"}
# Words that are encoded as one running text.
_RUN = 256


class TextEncoder:
    """Encode texts with the ``tokenizers`` library, each distinct word once where the split pattern allows it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = WordCache(self.encode_words)
        names = sorted(self.tokenizer.get_vocab().items(), key=lambda token: token[1])
        self.leads = {lead: np.zeros(names[-1][1] + 1, bool) for lead in _LEADS}
        for lead, sign in _LEADS.items():
            self.leads[lead][[place for token, place in names if token.startswith(sign)]] = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec["pre_tokenizer"] or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", False)
                        and not before["add_prefix_space"] and spec["normalizer"] is None
                        and not any({" ", "\n"} & set(t["content"]) or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed integers, without start, end or other added tokens."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, self.dtype).tobytes() for one in encoded]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The same for words that can stand alone, all led by a space, all by a line break, or none.

        Those with a lead are encoded as running text, many at a time.  Only the
        first token of each begins with the lead, which tells where to cut.
        """
        if not words or words[0][0] not in _LEADS:
            return self.encode_whole(words)
        leads = self.leads[words[0][0]]
        parts = [words[start:start + _RUN] for start in range(0, len(words), _RUN)]
        found: list[bytes] = []
        for part, ids in zip(parts, self.encode_whole(["".join(part) for part in parts]), strict=True):
            cuts = (np.flatnonzero(leads[np.frombuffer(ids, self.dtype)]) * self.dtype.itemsize).tolist()
            if len(cuts) == len(part):
                found += [ids[start:end] for start, end in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
            else:
                found += self.encode_whole(part)
        return found

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Ids of each text followed by the id ``end``."""
        last = np.array([end], self.dtype).tobytes()
        found = self.words.split(texts) if self.by_word else [None] * len(texts)
        return [np.frombuffer((self.encode_whole([text])[0] if one is None else one[0] + b"".join(one[1])) + last,
                              self.dtype) for text, one in zip(texts, found, strict=True)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
