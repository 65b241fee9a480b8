"""What the toxicity classifier learns from."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.labelled import labelled_sample


def test_copies_do_not_push_out_rare_insults():
    rng = np.random.default_rng(5)
    words = ["".join(letters) for letters in itertools.product("abcdefghijklm", repeat=3)]
    # Made-up stand-ins for insults, each in a few toxic texts only.
    toxic = [f"{' '.join(rng.choice(words, 20))} insult{chr(97 + i % 20) * 3}" for i in range(400)]
    clean = [" ".join(rng.choice(words, 20)) for _ in range(2600)]
    copies = [" ".join(f"{chr(97 + i // 26)}{chr(97 + i % 26)}copied" for i in range(300))] * 1500
    texts = toxic + clean + copies
    has = [np.array(sorted(toxicity.text_features(text))) for text in texts]
    own, other = zip(*(map(np.array, toxicity.swapped_mentions(text)) for text in texts), strict=True)
    model = toxicity.fit_texts(has, list(own), list(other), np.arange(len(texts)) < len(toxic))
    assert all(toxicity.word_features(f"insult{chr(97 + i) * 3}")[0] in model.weights for i in range(20))
    assert toxicity.word_features("aacopied")[0] not in model.weights


def test_labels_are_not_taken_from_extra_columns_of_documents(spark):
    docs = spark.createDataFrame([(1, "a", 5, 7, 9), (2, "b", 5, 7, 9)], "doc_id long, text string, _label int, _id int, label int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", F.upper("text"), 10)
    assert {tuple(row) for row in sample.collect()} == {(1, "A"), (0, "B")}
