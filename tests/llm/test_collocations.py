"""Phrase counts and scores against a plain version, on small made-up texts."""

import collections
import random
import re

import pytest

from quarry.llm import collocations


def plain(rows, min_count):
    held, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    held[lang, tuple(words[k:k + size])] += 1
    often = {k: c for k, c in held.items() if c >= min_count and len(k[1]) > 1}
    out = {}
    for (lang, words), a in often.items():
        if any(lang == other and c >= a and any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
               for (other, longer), c in often.items() if len(longer) > len(words)):
            continue
        cuts = [(1000 * a * n[lang] // (held[lang, words[:k]] * held[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out[lang, " ".join(words)] = a, held[lang, words[:k]], held[lang, words[k:]], n[lang], score
    return out


@pytest.mark.parametrize("group_rows", [40, 2_000_000])
def test_collocations_equal_a_plain_count(spark, monkeypatch, group_rows):
    monkeypatch.setattr(collocations, "PART_BYTES", group_rows * 5)  # the smaller value cuts long texts
    random.seed(9)
    words = ["New", "york", "the", "of", "é", "\x01odd", "from", "a", *(f"w{i}" for i in range(30))]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", "! "]
    rows = [("".join(w + random.choice(marks) for w in random.choices(words, [9, 9, 9, 5, 5, 3, 3, 3, *[1] * 30], k=random.randint(0, 60))),
             random.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("from " * 900, "en"), ("one two three four five six\n" * 9, "de"), ("x" * 50_000, "de")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n long").repartition(5)
    got = {(r.lang, r.phrase): tuple(r)[2:] for r in collocations.collocations(docs, min_count=8, group_rows=group_rows).collect()}
    assert got == plain(rows, 8)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big + 7), ("en", "a b", 2, big - 1)],
                                   "lang string, phrase string, words int, held long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (counts, totals))
    row = collocations.collocations(counts).first()
    assert row.score == 1000 * (big - 1) * 9 * big // (big * (big + 7))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
