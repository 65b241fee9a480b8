"""Token counts, record files and packed sequences against the tokenizer library's own ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import sequence_packing, token_counts, token_records
from starmart.llm.text_encoder import TextEncoder
from starmart.llm.word_cache import WordCache

END = 2
SCHEMA = "part string, doc_id long, text string, start int"
TEXTS = [None, "", " ", "It's  two  spaces\n\n and\ttabs ", "aaaaaaaaaaaaaaaa", "naïve café Ωμέγα 漢字 🙂", "12 345,678.90!?",
         "<s> </s> <|endoftext|> <unk>", "word " * 3000, "It's  two  spaces\n\n and\ttabs "]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(tokenizer_file) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([("x", 7 * i, text, 0) for i, text in enumerate(TEXTS)], SCHEMA)


def _checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(docs, ids, tokenizer_file):
    found = {row["doc_id"]: row for row in token_counts.count_tokens(docs, tokenizer_file).collect()}
    for i, (text, own) in enumerate(zip(TEXTS, ids, strict=True)):
        row = found[7 * i]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), len(own), len(own) > 1024)


def test_words_around_a_line_break_are_looked_up_apart():
    computed = []
    cache = WordCache(lambda words: computed.extend(words) or [len(word) for word in words])
    assert cache.split(["one two\nthree", "six two\nten", "a \nb", ""]) == [(3, [4, 6]), (3, [4, 4]), None, None]
    assert sorted(computed) == ["\nten", "\nthree", " two", "one", "six"]


def test_any_mix_of_white_space_is_encoded_as_by_the_library(tokenizer_file):
    parts = ["a", "word", " ", " ", "\n", "\n", "\n\n", "\t", "\r", "\x1c", "\x85", "It's", "12", ".", "é", "漢", "</s>"]
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(parts, random.integers(0, 14))) for _ in range(3000)]
    expected = [one.ids for one in Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)]
    assert [ids[:-1].tolist() for ids in TextEncoder(tokenizer_file).encode(texts, END)] == expected
    assert token_counts.PairMerger(tokenizer_file).count(texts) == list(map(len, expected))


def test_records_round_trip_in_order(spark, docs, ids, scratch, tokenizer_file):
    files = token_records.write_records(docs, f"{scratch}/records", tokenizer_file, END)
    found = sorted(map(tuple, token_records.read_records(files, tokenizer_file).collect()))
    expected, start = [], 0
    for i, own in enumerate(ids):
        expected.append((7 * i, start, len(own) + 1, _checksum([*own, END])))
        start += len(own) + 1
    assert found == expected
    first = files.orderBy("part").first()
    backwards = list(token_records.read_positions(first["path"], range(first["records"] - 1, -1, -1)))
    assert len(backwards) == first["records"] and backwards[-1][:8] == bytes(8)
    damaged = f"{scratch}/damaged.records"
    with open(first["path"].removeprefix("file:"), "rb") as source, open(damaged, "wb") as out:
        data = bytearray(source.read())
        data[13] ^= 1  # one bit changed on purpose
        out.write(data)
    with open(damaged, "rb") as source, pytest.raises(ValueError):
        token_records.read_frame(source)


def test_packing_keeps_every_token_and_capacity(docs, ids, tokenizer_file):
    rows = sequence_packing.pack_documents(docs, tokenizer_file, END).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, own in enumerate(ids):
        at = 0
        for row in sorted(pieces[7 * i], key=lambda one: one["piece"]):
            assert row["start"] == at and row["ids_crc32"] == _checksum([*own, END][at:at + row["length"]])
            at += row["length"]
        assert at == len(own) + 1
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) == -(-sum(len(own) + 1 for own in ids) // 1024)


def test_shards_follow_the_number_of_pieces(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(sequence_packing, "SHARD_PIECES", 8)
    for doc in (1, None):
        long = spark.createDataFrame([("x", doc, "some words " * 40_000, 0)], "a string, doc_id long, text string, b int")
        rows = sequence_packing.pack_documents(long, tokenizer_file, END).collect()
        assert len({row["sequence_id"] >> 32 for row in rows}) > len(rows) / 16 > 3


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_best_fit_holds_all_three_capacities(choice):
    lengths = np.random.default_rng(1).integers(1, 600, 500)
    capacity = sequence_packing.Capacity(documents=3, attention=500_000, choice=choice)
    sequence, _ = sequence_packing.best_fit(lengths, capacity)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths ** 2).max() <= 500_000


def test_empty_tables(spark, scratch, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, tokenizer_file).count() == 0
    assert sequence_packing.pack_documents(none, tokenizer_file, END).count() == 0
    assert token_records.read_records(token_records.write_records(none, f"{scratch}/none", tokenizer_file, END),
                                      tokenizer_file).count() == 0
