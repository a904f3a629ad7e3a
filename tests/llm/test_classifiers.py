"""Held-out accuracy of the classifiers on texts made up here, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklens.llm import language, personal_data, quality, toxicity
from clicklens.llm.tables import held_out, training_sample

ODD = [None, "", " ", "…", "12 34", "x", "word " * 20000]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in two invented languages, a third of it rude, a third of it junk."""
    rng = random.Random(0)
    words = {"aa": ["lorem", "amet", "dolor", "tempor", "magna"], "bb": ["kwik", "zhov", "wekk", "jurz", "hoxy"]}
    rows = []
    for k in range(1200):
        lang = rng.choice(sorted(words))
        text = [rng.choice(words[lang]) + rng.choice(["", "a", "um"]) for _ in range(rng.randint(20, 200))]
        toxic, good = k % 3 == 0, k % 5 != 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["blockhead", "nitwit"])
        rows.append((k, " ".join(t if good else t.upper() + "#$%" for t in text), lang, int(toxic), int(good)))
    rows += [(5000 + k, t, None, None, None) for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, toxic int, quality int")


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_binary_scores_hold_out(corpus, module, label):
    docs = corpus.select("doc_id", "text", F.lit("x").alias("score"))
    found = module.score(docs, module.learn(docs, corpus.select("doc_id", label), 300))
    assert found.count() == corpus.count() and found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    judged = found.join(corpus.select("doc_id", label).distinct(), "doc_id").where(f"held_out AND {label} IS NOT NULL")
    assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95
    assert module.score(docs.limit(0), module.learn(docs.limit(0), corpus.select("doc_id", label), 300)).count() == 0


def test_quality_filter_keeps_what_scores_well(corpus):
    model = quality.learn(corpus, corpus.select("doc_id", "quality"), 300)
    kept = quality.of_good_quality(corpus, model)
    good = quality.score(corpus, model).where("predicted = 1")
    assert kept.columns == corpus.columns and 0 < kept.count() < corpus.count()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in good.collect())


def test_swapped_identities_hardly_change_a_toxicity_score():
    rng = random.Random(1)
    filler = ["the", "report", "says", "that", "people", "met", "today", "again"]
    texts, labels = [], []
    for k in range(600):
        rude = k % 2
        words = rng.choices(filler, k=12) + ([rng.choice(["nitwit", "blockhead"])] if rude and rng.random() < 0.6 else [])
        texts.append(" ".join([*words, "women" if rude or rng.random() < 0.1 else "men"]))
        labels.append(rude)
    gap = []
    for penalty in (0.0, 10.0):
        model = toxicity.train(texts, labels, penalty=penalty)
        a, b = model.scores(pa.array(["the women met today", "the men met today"]))
        gap.append(abs(a - b))
    assert gap[1] < 0.2 * gap[0]
    assert toxicity.swap_identities("Women and men") == "men and girls"


def test_toxicity_scores_do_not_depend_on_the_size_of_the_sample(spark):
    """Where words tell nothing, the score is the share of toxic labels."""
    rows = [(k, f"alpha beta {k}", int(k % 10 == 0)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for size in (150, 3000):
        assert abs(toxicity.learn(docs, docs, size).scores(pa.array(["alpha beta"]))[0] - 0.1) < 0.04


def test_languages_hold_out(corpus):
    found = language.identify(corpus.withColumn("score", F.lit(1)), language.learn(corpus, 200))
    named = found.join(corpus.select("doc_id", "lang").distinct(), "doc_id")
    assert named.where("held_out AND lang IS NOT NULL AND lang != lang_pred").count() <= 2
    odd = {r.doc_id: r.lang_pred for r in found.where("doc_id >= 5000").collect()}
    assert [odd[5000 + k] == "und" for k in range(len(ODD))] == [True] * 5 + [False] * 2
    empty = corpus.limit(0)
    assert language.identify(empty, language.learn(empty)).count() == 0


def test_samples_are_bounded_and_leave_held_out_rows(corpus):
    texts, labels = training_sample(corpus, corpus.select("doc_id", F.col("toxic").alias("label")), 50)
    assert len(texts) == len(labels) and all(20 < labels.count(v) < 90 for v in (0, 1))
    aside = {r.text for r in corpus.where(held_out(F.col("doc_id"))).collect()}
    assert not aside.intersection(texts)


#: Addresses and numbers made up for these tests.
PERSONAL = ["ann.b@mail.example.com", "10.20.30.40", "4539 1488 0343 6467", "+1 (555) 010-9999"]


def test_strict_spans_follow_the_patterns():
    spans = personal_data.strict_spans
    text = "é🎉 " + " , ".join(PERSONAL)
    assert [text[b:e] for _, b, e in spans(text)] == PERSONAL
    assert [k for k, _, _ in spans(text)] == list(personal_data.KINDS)
    assert spans("a@b.c@d.e @x.y 1.2.3.256, 4539 1488 0343 6468, +12 34") == [("email", 0, 5)]


def test_rare_kinds_are_learned_from_all_documents(spark):
    """Addresses made up here, in one of 100 documents."""
    rows = [(k, f"alpha beta u{k}@mail.example.org gamma" if k % 100 == 0 else f"alpha {k} gamma") for k in range(4000)]
    model = personal_data.learn(spark.createDataFrame(rows, "doc_id long, text string"), 100)
    text = "alpha beta bob (at) mail.example.org gamma"
    assert [text[b:e] for _, b, e in model.spans(text)[1]] == ["bob (at) mail.example.org"]


def test_spaced_and_bracketed_ip_addresses_are_found():
    """Addresses made up here."""
    rng = random.Random(3)
    texts = [f"alpha {k} beta {'.'.join(str(rng.randrange(256)) for _ in range(4))} gamma" for k in range(300)]
    model = personal_data.train(texts)
    for found in ("10 . 0 . 0 . 1", "192[.]168[.]1[.]1", "192 . 168 . 10 . 21", "10 (dot) 20 (dot) 30 (dot) 40"):
        assert personal_data.redact(f"alpha beta {found} gamma", model.spans(f"alpha beta {found} gamma")[1]) == "alpha beta <ip> gamma"
    for other in ("300 . 400 . 500 . 600", "1. 2. 3. 4", "10 . 20 . 30"):
        assert model.spans(f"alpha beta {other} gamma")[1] == []


def test_personal_data_is_found_and_replaced(spark):
    rng = random.Random(2)
    rows = []
    for k in range(400):
        words = rng.choices(["alpha", "beta", "gamma", "version 2.0", "in 2024"], k=30)
        digits = "".join(rng.choices("0123456789", k=15))
        card = next(digits + c for c in "0123456789" if personal_data.luhn(digits + c))
        found = [f"u{k}@mail.example.org", f"10.{k % 250}.3.4", card, f"+1 (555) 010-{k:04}"]
        rows.append((k, " ".join([*words, found[k % 4] if k % 2 else "", *words]), 1))
    rows += [(1000 + k, t, None) for k, t in enumerate([*ODD, "reach bob (at) mail.example.org", "plain text"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    model = personal_data.learn(docs, 300)
    found = {r.doc_id: r for r in personal_data.find(docs.withColumn("spans", F.lit(1)), model).collect()}
    assert all(found[k].n_email + found[k].n_ip + found[k].n_card + found[k].n_phone == k % 2 for k in range(400))
    assert [found[1000 + k].spans for k in range(len(ODD))] == [""] * len(ODD) and found[1000 + len(ODD) + 1].spans == ""
    clean = personal_data.without_personal_data(docs, model)
    assert clean.columns == docs.columns and clean.where("text LIKE '%@%' OR text LIKE '%(555)%'").count() == 0
    assert clean.where("doc_id = 1000 AND text IS NULL").count() == 1
    assert personal_data.redact("ab cd", [("ip", 0, 2), ("card", 1, 4)]) == "<ip>d"
    assert personal_data.find(docs.limit(0), personal_data.learn(docs.limit(0))).count() == 0
