"""Near-duplicate groups against a comparison of all pairs of whole shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from starmart.llm.near_duplicates import _sketched, near_duplicates

SCHEMA = "key string, doc_id long, text string, class int, id string"


def _sets(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _expected(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {doc: _sets(text, width) for doc, text in docs}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * max(len(sets[a] | sets[b]), 1):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if one == high else one for doc, one in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def _documents() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one  TWO"), (905, "two one")]
    for base in range(6):
        text = rng.choices(words, k=120)
        for copy in range(9):  # each copy changes the one before it, so groups are chains
            docs.append((base * 20 + copy, " ".join(text)))
            text = list(text)
            for _ in range(copy % 4):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs.append((950, "long " + " ".join(rng.choices(words, k=40_000))))
    return docs


def test_groups_equal_those_of_all_pairs(spark):
    docs = _documents()
    rows = [("x", doc, text, 1, "y") for doc, text in docs]
    table = spark.createDataFrame([*rows, rows[10], ("x", None, "no id here at all", 1, "y")], SCHEMA)
    found = near_duplicates(table, width=4).collect()
    assert len(found) == len(docs) + 2
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found if row["doc_id"] is not None} == \
        _expected(docs, 4, 80)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in found if row["doc_id"] is not None)


def test_empty_table_has_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_low_bits_of_two_shingles_agree_by_a_new_chance_under_each_function():
    shingles = np.random.default_rng(2).integers(0, 1 << 63, 60).astype(np.uint64)
    planes = np.stack(_sketched([shingles[i:i + 1] for i in range(60)])[3:], axis=1).view(np.uint8)
    low, high = np.split(np.unpackbits(planes, axis=1, bitorder="little"), 2, axis=1)
    equal = ((low[1:] == low[0]) & (high[1:] == high[0])).mean(axis=1)
    assert 0.05 < equal.min() and equal.max() < 0.5
