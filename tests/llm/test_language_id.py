"""Language identification on short invented and everyday phrases."""

from __future__ import annotations

import os
import random

import pytest

from tenderlens.llm import language_id

ENGLISH = "the weather is fine and the children are playing in the garden with their friends"
GERMAN = "das wetter ist heute schön und die kinder spielen mit ihren freunden im garten"
ROWS = "id long, text string, declared string, host string, suffix string"


@pytest.fixture(scope="module")
def profiles(table):
    return language_id.learn_profiles(table([(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "fr"), (4, "x", None)],
                                            "doc_id long, text string, lang string"))


def test_text_decides_and_priors_help_where_it_is_silent(table, profiles):
    rows = [(i, ENGLISH[i:], None, "a.example", "example") for i in range(9)]
    rows += [(20, f"<html><p class='die das'>{GERMAN}</p><script>the and the</script>", "en", "b.example", "example"),
             (21, "123 !!", None, "a.example", "example"), (22, None, "de-AT", None, None), (23, "", "xx", "b.example", "example")]
    got = {r["id"]: r for r in language_id.identify_languages(table(rows, ROWS), profiles).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["lang"] == "en" and got[i]["accepted"] for i in range(9))
    assert got[20]["lang"] == "de" and got[20]["accepted"]
    assert got[21]["lang"] == "en" and got[21]["text_lang"] is None and not got[21]["accepted"]
    assert got[22]["lang"] == "de" and not got[22]["accepted"]


def test_no_rows_and_no_profiles(table, profiles):
    assert language_id.identify_languages(table([], ROWS), profiles).count() == 0
    none = language_id.learn_profiles(table([], "doc_id long, text string, lang string"))
    row, = language_id.identify_languages(table([(1, ENGLISH, None, None, None)], ROWS), none).collect()
    assert not row["accepted"]


def sentences(text, count, seed):
    """Invented texts of the words of a sentence."""
    r = random.Random(seed)
    return [" ".join(r.choices(text.split(), k=r.randrange(12, 60))) for _ in range(count)]


def test_text_in_no_known_language_is_rejected(table):
    known = [(text, lang) for sentence, lang in ((ENGLISH, "en"), (GERMAN, "de")) for text in sentences(sentence, 60, lang)]
    profiles = language_id.learn_profiles(table([(i, *k) for i, k in enumerate(known)], "doc_id long, text string, lang string"))
    foreign = ["Wczoraj wieczorem poszliśmy do kina, a potem długo rozmawialiśmy o filmie przy herbacie.",
               "Eilen illalla menimme elokuviin ja sen jälkeen puhuimme pitkään elokuvasta teekupin ääressä.",
               "Dün akşam sinemaya gittik ve sonra çay içerken film hakkında uzun uzun konuştuk.",
               "Вчера вечером мы пошли в кино, а потом долго говорили о фильме за чашкой чая.",
               "昨天晚上我们去看了电影，然后一边喝茶一边聊了很久关于这部电影的事情。"]
    clean = sentences(ENGLISH, 40, "new") + sentences(GERMAN, 40, "neu")
    rows = [(i, text, "en", "a.example", "example") for i, text in enumerate(foreign + clean)]
    got = {r["id"]: r for r in language_id.identify_languages(table(rows, ROWS), profiles).collect()}
    for i in range(len(foreign)):
        assert not got[i]["accepted"] and got[i]["lang"] is None and got[i]["text_lang"] is None
    assert [got[i + len(foreign)]["lang"] for i in range(80)] == ["en"] * 40 + ["de"] * 40
    assert all(got[i + len(foreign)]["accepted"] for i in range(80))


def test_rare_languages_get_a_profile(table, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 3)
    rows = [(i, ENGLISH, "en") for i in range(200)] + [(200, GERMAN, "de")]
    assert language_id.learn_profiles(table(rows, "doc_id long, text string, lang string")).languages == ["de", "en"]


def test_everyday_sentences_with_profiles_from_other_prose(spark):
    """The tables' prose is about nothing; sentences on everyday subjects still count as known, those in other languages do not."""
    known = {
        "en": ["The bus was late again, so we walked to the station in the rain.", "She will send you the report when it is ready for the meeting."],
        "fr": ["Le train est arrivé en retard et nous avons attendu dans la gare.", "Elle prépare une soupe pour les enfants qui rentrent de l'école."],
        "de": ["Der Bus war wieder zu spät und wir sind im Regen nach Hause gegangen.", "Sie schickt dir den Bericht, wenn er für die Sitzung fertig ist."],
        "es": ["El tren llegó tarde y tuvimos que esperar en la estación con los niños.", "Ella prepara una sopa para las personas que vienen a la casa."]}
    foreign = ["Autobus znowu się spóźnił, więc poszliśmy na dworzec w deszczu.", "Bussi oli taas myöhässä, joten kävelimme asemalle sateessa.",
               "Otobüs yine gecikti, biz de yağmurda istasyona yürüdük.", "Автобус опять опоздал, и мы пошли на вокзал под дождём.", "公共汽车又晚点了，所以我们冒雨走到了车站。"]
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    texts = [(text, lang) for lang, each in known.items() for text in each] + [(text, None) for text in foreign]
    rows = spark.createDataFrame([(i, text, None, "a.example", "example") for i, (text, _) in enumerate(texts)], ROWS)
    got = {r["id"]: r for r in language_id.identify_languages(rows, language_id.learn_profiles(docs)).collect()}
    assert [(got[i]["lang"], got[i]["accepted"]) for i in range(len(texts))] == [(lang, lang is not None) for _, lang in texts]
