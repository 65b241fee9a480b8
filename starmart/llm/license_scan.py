"""Find license statements in documents by ordered signature rules, with DataFrame functions only.

A scan takes the words of a text and looks for the rules' keywords among them.
Only where a keyword stands are its rules tried, on the few words that follow,
so the cost follows the number of keywords and not rules times text.  Detections
are intervals of words.  One that lies inside another is dropped if the other
has a stronger tier, or the same tier and more words: "GNU Lesser General Public
License 2.1" is one license, not three.  Detections that only overlap both stay.

No row leaves its task: there is no shuffle, and a source with a third of all
documents, or a passage that they all share, costs what its text costs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.license_rules import CERTAINTY, Rule, default_rules

#: Phrases whose labels always stay, wherever the phrase stands.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Words from a keyword on that a rule may look at.
REACH = 32

# A word: digits, ASCII letters and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BASE_TIER = 0


def _rules_by_keyword(rules: Sequence[Rule]) -> tuple[list[str], Column]:
    """The keywords, and a constant map from each to its rules."""
    found: dict[str, list[Column]] = {}
    for rule in rules:
        # (?i) folds ASCII letters only, as the words keep the case of the text.
        pattern = F.lit(rf"(?i)^{rule.pattern}(?= |\z)")
        found.setdefault(rule.keyword, []).append(
            F.struct(F.lit(rule.label).alias("label"), F.lit(rule.tier).alias("tier"), pattern.alias("pattern")))
    pairs = [part for keyword, group in found.items() for part in (F.lit(keyword), F.array(*group))]
    return list(found), F.create_map(*pairs)


def _length(words: Column) -> Column:
    """Words in a text that single spaces separate; 0 for an empty one."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1)


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Per keyword with a match, in text order: its place and the rules that match there."""
    keywords, by_keyword = _rules_by_keyword(rules)
    places = F.filter(F.transform(words, lambda word, i: F.when(F.lower(word).isin(keywords), i)), lambda i: i.isNotNull())
    spans = F.transform(places, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i + 1, REACH), " ").alias("span")))
    tried = F.transform(spans, lambda at: F.struct(at["start"].alias("start"), F.filter(
        F.transform(by_keyword[F.lower(F.substring_index(at["span"], " ", 1))], lambda rule: F.struct(
            rule["label"].alias("label"), rule["tier"].alias("tier"),
            _length(F.call_function("regexp_extract", at["span"], rule["pattern"], F.lit(0))).alias("length"))),
        lambda hit: hit["length"] > 0).alias("hits")))
    return F.filter(tried, lambda at: F.size(at["hits"]) > 0)


def _surviving(found: Column) -> Column:
    """The hits of ``found`` that no stronger hit contains."""
    def contained(at: Column, hit: Column, other_at: Column, other: Column) -> Column:
        stronger = (other["tier"] < hit["tier"]) | ((other["tier"] == hit["tier"]) & (other["length"] > hit["length"]))
        return (other["tier"] > _BASE_TIER) & stronger & (other_at["start"] + other["length"] >= at["start"] + hit["length"])

    def kept(at: Column, i: Column) -> Column:
        # A hit has REACH words at most, so only the last REACH places can hold one that reaches this far.
        first = F.greatest(i - REACH + 2, F.lit(1))
        near = F.slice(found, first, i - first + 2)
        return F.filter(at["hits"], lambda hit: (hit["tier"] > _BASE_TIER) & ~F.exists(
            near, lambda other_at: F.exists(other_at["hits"], lambda other: contained(at, hit, other_at, other))))

    return F.flatten(F.transform(found, kept))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, base: Mapping[str, str] = BASE_PHRASES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses that each document names, one row per row of ``docs``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the places of ``base`` phrases;
    ``first_word`` and ``last_word``, the first and last of these places, counted
    in words from 0, or NULL; ``base_labels``, their labels; ``labels``, these and
    the labels of ``rules``; and ``score``, how sure the strongest statement is.
    Labels are distinct, sorted and joined by commas.

    A NULL text counts as empty: it has no words, no labels and score 0.  Repeated
    rows and ids give a row each.  Whole texts are read, whatever their length, and
    other columns of ``docs`` are ignored.
    """
    phrases = [Rule(label, _BASE_TIER, phrase) for phrase, label in base.items()]
    every = phrases + list(default_rules() if rules is None else rules)
    # Each step is a column of its own, so that no step is worked out again for every word.
    words = docs.select(F.col(doc_id).alias("doc_id"), F.regexp_extract_all(
        F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), F.lit(0)).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), _detections(F.col("words"), every).alias("found"))
    based = F.filter("found", lambda at: F.exists(at["hits"], lambda hit: hit["tier"] == _BASE_TIER))
    scanned = found.select("doc_id", "n_words", based.alias("based"), _surviving(F.col("found")).alias("kept"))
    base_labels = F.transform(F.filter(F.flatten("based.hits"), lambda hit: hit["tier"] == _BASE_TIER), lambda hit: hit["label"])
    certainty = F.create_map(*[F.lit(part) for pair in CERTAINTY.items() for part in pair])
    surest = F.array_min(F.transform("kept", lambda hit: hit["tier"]))
    return scanned.select(
        "doc_id", "n_words", F.size("based").cast("long").alias("n_base"),
        F.get("based.start", F.lit(0)).cast("long").alias("first_word"),
        F.try_element_at("based.start", F.lit(-1)).cast("long").alias("last_word"),
        _joined(base_labels).alias("base_labels"),
        _joined(F.concat(base_labels, F.transform("kept", lambda hit: hit["label"]))).alias("labels"),
        F.coalesce(F.try_element_at(certainty, surest), F.lit(0.0)).alias("score"),
    )
