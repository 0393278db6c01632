"""Every operator on texts against a plain version of its rule, on small made-up corpora."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (contamination, near_duplicates, passages, secrets, suffixes, templates, toxicity)
from quarry.llm.hashing import WHITESPACE, split_words, utf8_bytes

DOCS = "doc_id long, text string, block int, n_words string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Random words with copied passages, edited copies, equal texts and odd rows."""
    random.seed(5)
    words = ["Éa", "the", "of", "and", *(f"w{i}" for i in range(300))]
    texts = [" ".join(random.choices(words, k=random.randint(1, 150))) for _ in range(60)]
    for i in range(40):
        a, b = random.choice(texts).split(" "), random.choice(texts).split(" ")
        cut = random.randrange(len(a))
        texts.append(" ".join(b[:20] + a[cut:cut + 60] + b[20:]))
        c = random.choice(texts).split(" ")
        c[random.randrange(len(c))] = "edited"
        texts.append(" \n".join(c))
    texts += [texts[0], texts[0], "Three short words", "three SHORT words", "", None, " \t ", "the " * 200, "x" * 300, "x" * 120]
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5), [(i, t or "") for i, t, *_ in rows]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_passages(corpus):
    docs, rows = corpus
    seen, expected = set(), {}
    for i, text in rows:
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    assert {r[0]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()} == expected


def test_repeated_strings(corpus):
    docs, rows = corpus
    first, expected = {}, {}
    for i, text in rows:
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    for i, text in rows:
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    got = {r[0]: (bytes(r[1]), *tuple(r)[2:]) for r in suffixes.remove_repeated_strings(docs).collect()}
    assert got == expected


def test_loser_tree_merges_and_knows_shared_prefixes():
    random.seed(3)
    for _ in range(100):
        runs = [sorted(bytes(random.choices(b"ab", k=random.randint(1, 6))) for _ in range(random.randint(0, 7)))
                for _ in range(random.randint(1, 6))]
        merged = suffixes.merge_runs([(run, suffixes.front_code(run)[0]) for run in runs])
        strings = [runs[r][i] for r, i, _ in merged]
        assert strings == sorted(x for run in runs for x in run)
        assert [n for *_, n in merged] == [suffixes.common_prefix(a, b) for a, b in zip([b"", *strings], strings)]


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(corpus, monkeypatch, size):
    docs, rows = corpus
    monkeypatch.setattr(near_duplicates, "TILE", 3)  # groups of several tiles
    sets = {}
    for i, text in rows:
        words = split(text.lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, shingle_words=size).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_pipeline_keeps_texts_that_are_near_only_by_short_shingles(spark):
    # one changed word of 44: similarity 37/45 by 4-word shingles, 35/45 by 5-word ones
    words = [f"w{i}" for i in range(44)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "edited", *words[21:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_benchmark_overlap(spark, corpus):
    docs, rows = corpus
    items = [(1, " ".join(split(rows[3][1])[:30])), (2, "Edited"), (3, None), (4, rows[0][1].upper()), (None, "w5 w6"), (2, "Edited")]
    index = collections.defaultdict(set)
    for i, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            index[tuple(words[k:k + size])].add(i)
    expected = {}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hit, found = [False] * len(words), set()
        for size in {len(w) for w in index}:
            for k in range(len(words) - size + 1):
                if known := index.get(tuple(words[k:k + size])):
                    hit[k:k + size] = [True] * size
                    found |= known
        expected[i] = (len(words), sum(hit), sorted(str(x) for x in found if x is not None))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination.benchmark_overlap(docs, table).collect()}
    assert got == expected
    assert {r.n_hit for r in contamination.benchmark_overlap(docs, table.limit(0)).collect()} == {0}


def test_benchmark_items_of_any_length(spark):
    long = [f"w{i}" for i in range(45_000)]
    docs = spark.createDataFrame([(1, "the " + " ".join(long[30_000:30_020])), (2, "the end"), (3, " ".join(long[:12])),
                                  (4, "no such word")], "doc_id long, text string")
    items = spark.createDataFrame([("long", " ".join(long)), ("the", "The"), ("twelve", " ".join(long[:12]))], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination.benchmark_overlap(docs, items).collect()}
    assert got == {1: (21, ["long", "the"]), 2: (1, ["the"]), 3: (12, ["twelve"]), 4: (0, [])}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert passages.remove_repeated_passages(none).count() == 0
    assert suffixes.remove_repeated_strings(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert templates.drop_recurring_lines(none).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    odd = "gR7kQ2mZx9LpW4vT8nBy3Hs6"
    texts = {1: "é password = 'abcd1234efgh' end", 2: "AKIA" + "Q7" * 8, 3: "f0" * 20, 4: "token=secret:longvalue1",
             5: None, 6: f"key {odd} here", 7: "internationalisation-of-documents2 " * 3}
    # words as they occur in ordinary text, and random values behind known names
    random.seed(1)
    letters = secrets.ALPHABET[:62]
    texts |= {i: "secret=" + "".join(random.choices(letters, k=40)) for i in range(10, 200)}
    texts |= {i: "documents of international organisation with 2 names" for i in range(200, 400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.log_ratio(secrets.corpus_transitions(docs.where("doc_id >= 10"))))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where("doc_id < 10").collect()}
    assert got == {1: [("assign", 2, 26)], 2: [("access", 0, 20)], 3: [("hex", 0, 40)], 4: [], 5: [],
                   6: [("random", 4, 28)], 7: []}


def test_secret_models_do_not_depend_on_partitions(spark):
    # The credentials are made up for the test.
    texts = [None, "", "a", "password=abcdefgh12", "é", "no secret here", "x" * 1500000 + "yz", "token: 'Zz09Zz09Zz09'", "end"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = [{(r.random, r.pair): r.n for r in secrets.corpus_transitions(docs.repartition(n)).collect() if r.n} for n in (1, 2, 9)]
    assert counts[0] == counts[1] == counts[2]
    x, y, z, a = (secrets.ALPHABET.index(c) + 1 for c in "xyza")
    size = secrets.SIZE
    assert counts[0][False, x * size + x] == 3 * 1499999 and counts[0][False, y * size + z] == counts[0][False, z * size] == 3
    assert (False, a * size + x) not in counts[0]
    assert secrets.corpus_transitions(docs.limit(0)).where("n > 0").count() == 0


def test_toxicity_learns_from_positive_and_unlabelled_text(spark):
    # Made up for the test: "grobnar" marks a toxic text.
    random.seed(2)
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join([*random.choices(words, k=60), *(["grobnarish"] if i % 7 == 0 else [])]), int(i % 7 == 0))
            for i in range(700)] + [(800, None, 0), (801, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300"))
    scores = table.select("doc_id", "toxic", toxicity.toxicity_score(table["text"], model).alias("score")).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scores]) > 0.99
    assert all(0 <= r.score <= 1 for r in scores)


def test_toxicity_learns_wording_of_few_toxic_texts(spark):
    # Made up for the test: "grobnar" marks most toxic texts, "zimbrick" 19 of 1000.
    random.seed(4)
    words = [f"word{i}" for i in range(400)]
    marks = ["zimbrick"] * 19 + ["grobnar"] * 981 + ["plain"] * 5000
    rows = [(i, " ".join([*random.choices(words, k=12), mark]), int(i < 1000)) for i, mark in enumerate(marks)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table)
    texts = spark.createDataFrame([("a zimbrick text",), ("a plain text",)], "text string")
    scores = [r[0] for r in texts.select(toxicity.toxicity_score(texts["text"], model)).collect()]
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_recurring_lines(spark):
    rows = [(i, f"Hello user {i * 7} and welcome back here\nown line {'x' * i}", "en") for i in range(12)]
    rows += [(50, None, "en"), (51, "", "en"), (52, "once only", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in templates.drop_recurring_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (f"own line {'x' * i}", 1) for i in range(1, 12))
    assert got[50] == (None, 0) and got[51] == ("", 0) and got[52] == ("once only", 0)


def test_short_statements_and_rows_of_numbers_are_no_templates(spark):
    rows = [(i, f"The answer is {chr(97 + i) * 3}\n{i} {i * 7} 3\nPage {i} of 20") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_recurring_lines(docs).collect()}
    assert got == {i: text if i == 0 else text.rsplit("\n", 1)[0] for i, text in rows}


def test_lines_with_equal_beginnings_have_several_templates(spark):
    # Made up for the test: three kinds of notices with the same first words and length.
    days = ["Monday", "Tuesday", "Friday"]
    notices = [*(f"This article was written by {'a' * i}x {'b' * i}y" for i in range(30)),
               *(f"This article was updated on {days[i % 3]}{'c' * i} morning" for i in range(20)),
               *(f"This article was written for {'d' * i}z readers" for i in range(12))]
    docs = spark.createDataFrame([(i, f"{x}\nown {'x' * i}") for i, x in enumerate(notices)], "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in templates.drop_recurring_lines(docs).collect()}
    assert got == {i: int(i not in (0, 30, 50)) for i in range(len(notices))}


def test_long_lines_count_from_the_second_document_on(spark):
    paragraph = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{paragraph}\nown {'x' * i}\nshort and common line here") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_recurring_lines(docs).collect()}
    assert got == {i: text if i == 0 else text.split("\n", 1)[1] for i, text in rows}


def test_long_lines_with_variable_fields(spark):
    # Made up for the test: one notice of 200 words, of which every twentieth differs.
    rows = [(i, " ".join(f"n{i}x{k}" if k % 20 == 10 else f"word{'ab'[k % 2] * (k + 1)}" for k in range(200))) for i in range(12)]
    docs = spark.createDataFrame([*rows, (20, "own " * 200)], "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in templates.drop_recurring_lines(docs).collect()}
    assert got == {0: 0, 20: 0} | {i: 1 for i in range(1, 12)}


def test_regular_patterns_of_two_letters_differ(spark):
    # each word is the other with its letters swapped, a pattern on which polynomial hashes collide
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    rest = [f"w{i}" for i in range(30)]
    texts = [(1, " ".join([a, *rest[:12]])), (2, " ".join([b, *rest[:12]])),
             (3, " ".join(a)), (4, " ".join(b))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert len({h for _, t in texts[:2] for h in split_words(*utf8_bytes(pa.array([t])), WHITESPACE).hash}) == 14
    few = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(few).collect()} == {1, 2}
    items = docs.where("doc_id = 1").select(F.lit("one").alias("item_id"), "text")
    assert {r.doc_id: r.n_hit for r in contamination.benchmark_overlap(docs, items).collect()} == {1: 13, 2: 0, 3: 0, 4: 0}
    same = spark.createDataFrame([(1, f"{a} " + " ".join(rest[:19])), (2, f"{b} " + " ".join(rest[:19]))], "doc_id long, text string")
    assert {r.n_removed for r in passages.remove_repeated_passages(same).collect()} == {0}
