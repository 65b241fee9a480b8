"""Count a text's byte-pair tokens without making them: rank-synchronous merging in ragged arrays.

A batch of distinct words is one flat array of symbols with the word of each
symbol beside it.  In each round every word applies its own lowest-ranked pair,
all words at once, wherever the pair stands in it; words without a mergeable pair
are finished.  The symbols that are left are the tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.word_cache import WordCache

#: How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NO_RANK = np.iinfo(np.int64).max


def _byte_signs() -> dict[str, int]:
    """The printable sign that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PairMerger:
    """The merges of a byte-level tokenizer file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), before.get("use_regex"), spec["normalizer"]) != (
                "BPE", "ByteLevel", True, None) or before["add_prefix_space"] or model.get("ignore_merges"):
            raise ValueError("a plain byte-level BPE tokenizer file is needed")
        vocab = model["vocab"]
        self.of_byte = np.zeros(256, np.int64)
        for sign, byte in _byte_signs().items():
            self.of_byte[byte] = vocab[sign]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = WordCache(self.count_words)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols of each word after all merges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            ranks = np.where(owner[:-1] == owner[1:], self._pair_ranks(symbols[:-1], symbols[1:]), _NO_RANK)
            ranks = np.append(ranks, _NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            at = np.flatnonzero(merge)
            if len(at) > 1:  # in a run such as "aaaa" every second pair merges, from the left
                new_run = np.append(True, np.diff(at) != 1)
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.repeat(lowest != _NO_RANK, sizes)  # finished words leave
            keep[at + 1] = False
            np.subtract.at(counts, owner[at], 1)
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each text, split by the pattern; special strings count one each."""
        parts: list[bytes] = []
        owner: list[int] = []
        specials = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            plain = [word]
            if self.special and self.special.search(word):
                plain = self.special.split(word)
                specials[i] = len(plain) - 1
            for text in plain:
                found = SPLIT.findall(text)
                parts += [part.encode("utf-8", "surrogatepass") for part in found]
                owner += [i] * len(found)
        return (specials + np.bincount(owner, self.symbols_left(parts), len(words)).astype(np.int64)).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        return [self.count_words([text])[0] if found is None else found[0] + sum(found[1])
                for text, found in zip(texts, self.words.split(texts), strict=True)]


@lru_cache(maxsize=2)
def _merger(path: str) -> PairMerger:
    return PairMerger(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a column of whole texts; NULL and empty texts have none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for part in text_lists(texts) for n in _merger(tokenizer_file).count(part)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    Repeated rows give repeated results; other columns are ignored.
    """
    return docs.select(
        F.col(doc_id), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
