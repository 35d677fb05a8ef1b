"""Corpus operators on empty tables, on null texts and with columns whose names they use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hostwatch.llm import decontamination, exact_dedup, language, ngram_join, quotations, shard_shuffle, url_filter

ROWS = [(1, None, "x"), (2, "", "x"), (3, "one two three four", "x"), (4, "One two  three four", "x")]


@pytest.mark.parametrize("rows", [[], ROWS])
def test_rows_stay_whole(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string")
    items = spark.createDataFrame([("i", "two three")][:len(rows)], "item_id string, text string")
    assert exact_dedup.exact_duplicates(docs).count() == len(rows)
    assert shard_shuffle.shuffle_into_shards(docs, 3).count() == len(rows)
    found = decontamination.find_test_items(docs, items, ["doc_id", "run"], item_bytes=1).collect()
    assert sorted(r["doc_id"] for r in found if r["hit_words"]) == ([3, 4] if rows else [])
    groups = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_texts(docs).collect()}
    assert groups == ({1: 1, 2: 2, 3: 3, 4: 3} if rows else {})


def test_replies_follow_quotations(spark):
    # Made-up messages.
    rows = [(1, 0, "Shall we meet?"), (1, 1, "> Shall we meet?\nYes, at noon."), (1, 2, ">> Shall we meet?\n> Yes, at noon.\nFine."), (2, 0, None)]
    got = {(r["conv_id"], r["turn"]): r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert [got[1, t]["text"] for t in range(3)] == ["Shall we meet?", "Yes, at noon.", "Fine."]
    assert [got[1, t]["reply_depth"] for t in range(3)] == [0, 1, 2] and tuple(got[1, 2]["thread"]) == (1, 0)
    assert got[2, 0]["reply_to"] is None


def test_deeper_quotations_replace_a_lost_parent(spark):
    # Made-up messages: turn 1 is empty in the first conversation and missing from the second.
    rows = [(1, 0, "Shall we meet?"), (1, 1, ""), (1, 2, ">> Shall we meet?\nHello?"), (1, 3, ">>> Shall we meet?\n> Hello?\nYes."),
            (2, 0, "Is there tea?"), (2, 2, ">> Is there tea?\n> With milk.\nFine.")]
    got = {(r["conv_id"], r["turn"]): r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert {k: r["reply_to"] and tuple(r["reply_to"]) for k, r in got.items()} == {
        (1, 0): None, (1, 1): None, (1, 2): (1, 0), (1, 3): (1, 2), (2, 0): None, (2, 2): (2, 0)}
    assert got[1, 3]["reply_depth"] == 2 and tuple(got[1, 3]["thread"]) == (1, 0)


def test_repeated_lines_belong_to_their_latest_writer(spark):
    # Made-up messages: every third turn says the same, and so many that they fill several ranges.
    said = ["Thanks" if t % 3 == 0 else f"Point {t}\nThanks" if t == 7 else f"Point {t}" for t in range(60)]
    rows = [(1, t, "\n".join([*(f"> {x}" for x in said[t - 1].split("\n") if t), said[t]])) for t in range(60)]
    rows.append((1, 60, "> Point 7\n> Thanks\nAgreed."))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["turn"]: r["reply_to"] and r["reply_to"]["turn"] for r in got} == {0: None, **{t: t - 1 for t in range(1, 60)}, 60: 7}


# Made-up texts: many in English and a few in Greek.
LABELLED = [(i, f"House {i} stands by the river and its garden is green.", "en", "a.org") for i in range(600)] + [
    (i, f"Το σπίτι {i} είναι κοντά στο ποτάμι και έχει κήπο.", "el", "a.org") for i in range(600, 604)]
DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_rare_languages_are_learned(spark):
    docs = spark.createDataFrame(LABELLED, DOCUMENTS)
    model = language.fit(docs, training_rows=40)
    texts = spark.createDataFrame([("el", "Ο κήπος είναι κοντά στο σπίτι."), ("en", "The garden is by the house."), ("und", "บ้านอยู่ใกล้แม่น้ำ")], "want string, text string")
    none = F.lit(None).cast("string")
    assert model.languages == ["el", "en", "und"]
    assert all(r["want"] == r["language"] for r in language.identify(texts, model, ["want"], F.col("text"), none, none).collect())


def test_copies_teach_a_language_once(spark):
    docs = spark.createDataFrame(LABELLED, DOCUMENTS)
    copies = spark.createDataFrame(LABELLED[:1] * 300, DOCUMENTS)
    assert (language.fit(docs).log_chance == language.fit(docs.unionAll(copies)).log_chance).all()


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame(LABELLED[590:], DOCUMENTS).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 14


def test_repeated_ids_keep_a_good_text(spark):
    # Made-up texts: id 1 also has a copy of document 0, id 2 also has a text in an unknown language.
    rows = [*LABELLED, (1, LABELLED[0][1], "en", "a.org"), (2, "บ้านอยู่ใกล้แม่น้ำ" * 5, None, "a.org")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.count() == len(rows) - 1
    assert sorted(map(tuple, corpus_pipeline.without_copies(spark, known, "").collect())) == LABELLED


def test_terms_need_borders(spark):
    pages = spark.createDataFrame([("http://casino-x.org/",), ("http://casinos.org/",), ("http://free-bets.org",), (None,)], "url string")
    assert [r["verdict"] for r in url_filter.judge_urls(pages, []).collect()] == ["block", "allow", "block", "allow"]


def test_vocabulary_from_a_table(spark):
    rows = [("Glücksspiel", 1.0), ("gratis", 1 / 3), ("oferta", 1 / 3), ("hoy", 1 / 3), ("hoy", 0.1), (None, 1.0), ("", 1.0), ("org", 0.0)]
    terms = url_filter.read_terms(spark.createDataFrame(rows, "term string, weight double"))
    assert terms == {"glücksspiel": 1.0, "gratis": 1 / 3, "oferta": 1 / 3, "hoy": 1 / 3}
    urls = ["http://a.org/glücksspiel", "http://a.org/gratis-oferta", "http://a.org/gratis-oferta-hoy", "http://a.org/gratis/gratis/gratis"]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    assert [r["verdict"] for r in url_filter.judge_urls(pages, [], terms=terms).collect()] == ["block", "allow", "block", "allow"]
    assert url_filter.judge_urls(pages, [], terms={}).where("verdict = 'block'").count() == 0
    with pytest.raises(ValueError, match="more than 2"):
        url_filter.read_terms(spark.createDataFrame(rows, "term string, weight double"), most=2)
