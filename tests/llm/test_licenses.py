"""License notices, exact and changed. All texts are made up for the tests."""

import random
import re

import pytest

from quarry.llm import licenses


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def found(spark):
    random.seed(6)
    parts = ["Under the MIT", "license", "LICENSE,", "Apache License Version 2", "cc-by-nc", "cc", "by", "nc", "é", "word", "--", "7"]
    texts = {i: " ".join(random.choices(parts, k=random.randint(0, 40))) for i in range(150)}
    texts |= {500: None, 501: "", 502: "cc by nc " * 5000, 503: "x" * 100_000, 504: " - "}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, n_words string")
    return texts, {r.doc_id: r for r in licenses.find_licenses(docs.repartition(4)).collect()}


def test_phrases_equal_a_plain_search(found):
    texts, got = found
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = plain_words(text)
        expected = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                    if words[k:k + len(phrase.split())] == phrase.split()]
        assert got[i].n_words == len(words)
        assert sorted((p.word, p.label) for p in got[i].phrases) == sorted(expected)


def test_changed_notices_are_found_with_their_place(spark):
    texts = ["Lorem. Relased under the MIT licence, and more", "Licensed under the GNU General Public Licence; version 3.",
             "licensed under the GNU general public license version 2", "Lisensed under CC BY-SA 4.0", "under a tree"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.first_word, n.last_word) for n in r.notices] for r in licenses.find_licenses(docs).collect()}
    assert got == {0: [("mit", 1, 5)], 1: [("gpl-3", 0, 8)], 2: [("gpl-2", 0, 8)], 3: [("cc-by-sa", 0, 6)], 4: []}


def test_every_notice_survives_its_number_of_edits(spark):
    random.seed(8)
    rows = []
    for notice, label in licenses.NOTICES.items():
        for _ in range(10):
            letters = list(notice)
            for at in random.sample([i for i, c in enumerate(letters) if c != " "], len(notice) // licenses.LETTERS_PER_EDIT - 1):
                letters[at] = "q"
            rows.append((len(rows), f"some words {''.join(letters)} and others", label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = {r.doc_id: {n.label for n in r.notices} for r in licenses.find_licenses(docs).collect()}
    assert [i for i, _, label in rows if label not in got[i]] == []


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
