"""Fingerprints, benchmark leaks, page texts and the three text classifiers."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination, jobs, language_id, page_text, quality_ranking, revision_sketch, toxicity
from starmart.llm.page_blocks import Block, Element, blocks
from starmart.sources.tables import read_table

SCHEMA = "shingle string, doc_id long, text string, place int"


def _words(first: int, count: int) -> str:
    return " ".join(f"word{i * i % 977}" for i in range(first, first + count))


def test_fingerprints_follow_the_next_document(spark):
    texts = {3: _words(0, 400), 5: _words(450, 90), 8: None, 9: "", 12: _words(0, 400), 20: "\U0001F642é " * 9}
    table = spark.createDataFrame([("x", doc, text, 0) for doc, text in texts.items()], SCHEMA)
    found = {row["doc_id"]: row for row in revision_sketch.compare_with_edits(table).collect()}
    order = sorted(texts)
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        text, following = texts[doc] or "", texts[after] or ""
        quarter = len(text) // 4
        new = text[:len(text) - quarter] + following[:quarter]
        assert found[doc]["n_chars"] == len(text)
        assert found[doc]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        assert 0 <= found[doc]["near_next"] <= 1 and 0 <= found[doc]["near_edited"] <= 1
    assert found[3]["fingerprint"] == found[12]["fingerprint"] != found[5]["fingerprint"]
    assert found[3]["near_edited"] > 0.6 > 0.2 > found[3]["near_next"]
    assert revision_sketch.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_peeling_recovers_exactly_the_passages_that_differ():
    one, other = revision_sketch.passages([_words(0, 3000)]), revision_sketch.passages([_words(0, 2000) + "\nnew end"])
    found, _ = revision_sketch.differences(one, other, 1)
    assert set(found.tolist()) == set(one[0].tolist()) ^ set(other[0].tolist())


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [word for word in re.split(r"[\W_]+", (text or "").lower()) if word]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("broadcast", [4_000_000, 0])
def test_leaks_equal_those_of_all_pairs(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast)
    items = [(1, _words(0, 30)), (2, _words(500, 12)), (3, "Two words"), (4, None), (5, ""), (6, _words(0, 30))]
    docs = [(10, _words(2000, 5000) + " " + _words(0, 30).upper().replace(" ", ", ") + " " + _words(3000, 90)), (11, _words(0, 28)),
            (12, _words(0, 15)), (13, "two words!"), (14, None), (15, " "), (16, _words(500, 12)), (16, _words(500, 12))]
    found = decontamination.contained_items(
        spark.createDataFrame([("x", doc, text, 0) for doc, text in docs], SCHEMA),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(doc, item): len(_shingles(text) & _shingles(short)) / len(_shingles(short))
                for doc, text in docs for item, short in items
                if _shingles(short) and 100 * len(_shingles(text) & _shingles(short)) >= 80 * len(_shingles(short))}
    assert {(row["doc_id"], row["item_id"]): row["containment"] for row in found} == expected
    assert len(found) == len(expected) > 5


def test_main_text_of_pages(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.01"), "pages")
    model = page_text.fit(pages)
    body = [f"Sentence {i} tells of the harbour, its boats &amp; the weather of that day." for i in range(6)]
    html = ("<html><head><title>T</title><style>p {}</style></head><body><nav><a href='/'>Home</a><a href='/b'>News</a></nav>"
            f"<article><h1>The harbour</h1>{''.join(f'<p>{line}</p>' for line in body)}</article>"
            "<div class='comments'><p>Nice boats!</p></div><script>var a = '<p>no</p>';</script>"
            "<footer><p>Copyright of nobody</p></footer></body></html>")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<nav><a>Menu</a></nav>")]
    # Names around the whole page that speak of parts which it does not have there.
    misleading = [("<body>", '<body class="single has-sidebar">', "</body>"), ("<article>", '<div class="layout no-sidebar"><article>', "</body>"),
                  ("<body>", '<body><form action="/">', "</form></body>"), ("<body>", '<body><div id="comments-off">', "</div></body>")]
    rows += [(10 + i, "u", html.replace(old, new).replace("</body>", end)) for i, (old, new, end) in enumerate(misleading)]
    found = {row["page_id"]: row for row in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert {found[i]["text"] for i in (1, 10, 11, 12, 13)} == {" ".join(["The harbour", *body]).replace("&amp;", "&")}
    assert found[2]["text"] == found[3]["text"] == found[5]["text"] == ""
    assert all(row["n_chars"] == len(row["text"]) for row in found.values())


def test_leaks_of_items_without_an_id_do_not_depend_on_size(spark, monkeypatch):
    docs = spark.createDataFrame([("x", 1, _words(0, 60), 0), ("x", 2, _words(300, 60), 0)], SCHEMA)
    items = spark.createDataFrame([(None, _words(10, 30)), (7, _words(310, 30))], "item_id long, text string")
    for limit in (4_000_000, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", limit)
        found = decontamination.contained_items(docs, items).collect()
        assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, None), (2, 7)} and len(found) == 2


def test_every_name_and_word_describes_a_block():
    names = tuple(f"{a}{b}" for a in "pqrs" for b in "wxyz")
    words = [f"word{i}" for i in range(90)]
    plain, *changed = (page_text.block_vectors([Block(" ".join(text), Element(("div", *path)), 0.0)])[0] for text, path in [
        (words, names), (words, ("nav", *names)), *(([*words[:i], "harbour", *words[i + 1:]], names) for i in (1, 2, 4))])
    assert all((plain != other).any() for other in changed)


def test_labels_of_made_pages_not_learned_from():
    learned, others = (page_text.PageMaker([_words(i, 60) for i in range(40)], seed) for seed in (1, 2))
    model = page_text.train([(page_text.block_vectors(blocks(html)), labels)
                             for html, labels in (learned.page() for _ in range(600)) if len(labels)])
    right = total = 0
    for html, labels in (others.page() for _ in range(100)):
        chances, = model.label([page_text.block_vectors(blocks(html))])
        right, total = right + int(((chances >= 0.5) == labels).sum()), total + len(labels)
    assert right > 0.97 * total


ODD = [(1, None), (2, ""), (3, "12 - 7"), (4, "a"), (5, "x" * 200_000)]


def test_languages_of_documents_not_learned_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {row["lang_pred"] for row in language_id.identify(odd, nothing).collect()} == {"und"}


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.quality_scores, "quality", 0.8), (jobs.toxicity_scores, "toxic", 0.9)])
def test_labels_not_learned_from(spark, data_dir, job, label, least):
    folder = os.path.join(data_dir, "sf0.01")
    truth = read_table(spark, folder, "labels").where(F.col(label).isNotNull()).select("doc_id", label)
    scored = job(spark, folder).where("held_out").join(truth, "doc_id")
    assert scored.agg(F.avg((F.col(label) == F.col("predicted")).cast("int"))).first()[0] > least


def test_quality_is_learned_from_every_labelled_document(spark):
    # Made-up texts: 30 of 24,000 documents shout and are poor.  They come last by the hash of their ids.
    ids = spark.range(24_000).select(F.col("id").alias("doc_id"))
    loud = [row["doc_id"] for row in ids.orderBy(F.xxhash64("doc_id").desc()).limit(30).collect()]
    calm = F.concat(F.lit("calm words "), F.col("doc_id").cast("string"))
    docs = ids.select("doc_id", F.when(F.col("doc_id").isin(loud), "LOUD WORDS").otherwise(calm).alias("text"))
    labels = ids.select("doc_id", (~F.col("doc_id").isin(loud)).cast("int").alias("quality"))
    scored = quality_ranking.score_quality(docs, quality_ranking.fit(docs, labels)).join(labels, "doc_id")
    assert scored.where("predicted = quality").count() == 24_000


def test_classifiers_take_odd_texts_and_no_labels(spark):
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = quality_ranking.score_quality(odd, quality_ranking.fit(odd, labels)).collect()
    harmless = toxicity.score_toxicity(odd, toxicity.fit(odd, labels)).collect()
    assert {row["predicted"] for row in good} == {1} and {row["predicted"] for row in harmless} == {0}


def test_swapping_the_group_named_hardly_changes_a_score(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    model = toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scores = [model.score(f"The {term} people of the town met at the market.") for term in toxicity.IDENTITY_TERMS]
    assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5
