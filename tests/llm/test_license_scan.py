"""License statements found by signature rules, against a plain search of the word lists."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm.license_rules import NAME, PASSAGE, Rule, default_rules
from starmart.llm.license_scan import BASE_PHRASES, scan_licenses

# Columns beside doc_id and text carry names that the scan uses inside.
SCHEMA = "doc_id long, text string, words string, found int"


def _scan(spark, texts, **options):
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)], SCHEMA)
    return sorted(scan_licenses(docs, **options).collect(), key=lambda row: row["doc_id"])


def _plain(text: str | None) -> tuple:
    """Words, places of base phrases and their labels, found one word after the other."""
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_phrases_equal_a_plain_search(spark):
    pieces = ["MIT", "mit", "License", "license", "licenses", "apache", "APACHE", "General", "public", "é", "K", "x-y", "4"]
    gaps = [" ", " ", "\n", "-", ", ", "_", "\u2028", "\u00a0"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "  \n", "MIT License", "mit license " * 3000]
    for row, text in zip(_scan(spark, texts), texts, strict=True):
        assert tuple(row)[1:6] == _plain(text)
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1"),
    ("GNU Affero General Public License", "agpl,gpl"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0"),
    ("released under CC BY-NC-SA 4.0, code under the MIT license", "cc-by-nc-sa-4.0,mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and ...", "mit"),
    ("a licence to permit, a bsdish word, gplike", ""),
])
def test_the_strongest_rule_names_the_license(spark, text, labels):
    assert _scan(spark, [text])[0]["labels"] == labels


def test_containment_and_tiers_decide_between_rules(spark):
    rules = [Rule("wide", PASSAGE, "alpha beta gamma"), Rule("inner", NAME, "beta gamma"), Rule("over", NAME, "gamma delta"),
             Rule("long", NAME, "beta gamma delta")]
    texts = ["alpha beta gamma", "beta gamma", "alpha beta gamma delta", "alpha beta gamma " + "x " * 40 + "beta gamma"]
    found = [row["labels"] for row in _scan(spark, texts, rules=rules)]
    # In the third text "over" and "inner" lie inside "long", which reaches past "wide".
    assert found == ["wide", "inner", "long,wide", "inner,wide"]


def test_rules_are_many_and_start_with_their_keyword():
    rules = default_rules()
    assert len(rules) > 300 and [rule.tier for rule in rules] == sorted(rule.tier for rule in rules)
    assert all(re.match(rule.keyword + "(?![a-z0-9])", rule.pattern) for rule in rules)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
