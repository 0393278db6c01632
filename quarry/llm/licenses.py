"""Finding license notices in documents, also with misspelt or changed words.

A notice with at most k differing letters, cut into k + 1 pieces, holds at least one piece unchanged.
So exact pieces tell where a notice can stand, and only there the regex library looks for it with a
bounded number of edits.
"""

from __future__ import annotations

import bisect

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.catalog import load_table
from quarry.session import ship_code_by_value

#: Wordings that name a license wherever their words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices, found with one edit for every twelve letters.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
LETTERS_PER_EDIT = 12
#: Text searched at once.
PART_BYTES = 4 << 20
FOUND = ("doc_id long, n_words long, phrases array<struct<label:string,word:long>>, "
         "notices array<struct<label:string,first_word:long,last_word:long,edits:int,text:string>>")

#: A-Z become lower-case; ASCII other than letters and digits parts words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def spaced_words(text: str | None) -> bytes:
    """The words of a text in UTF-8, each with one space before it, and a last space."""
    words = b" " + (text or "").encode("utf-8", "replace").translate(WORD_BYTES) + b" "
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    return words


def places(text: bytes, part: bytes):
    """Every start of ``part``, overlaps included."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Notice:
    """A notice's pieces and its pattern with bounded edits."""

    def __init__(self, text: str, label: str):
        self.label, self.text = label, text.encode()
        self.edits = len(self.text) // LETTERS_PER_EDIT
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        self.pattern = regex.compile(b"(?e)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.text), self.edits))

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of the notice in ``text``; spans do not overlap."""
        reach = len(self.text) + self.edits + 1
        near = sorted((at - start - self.edits - 1, at - start + reach) for start, piece in self.pieces
                      for at in places(text, piece))
        found, done = [], 0
        for i, (first, last) in enumerate(near):
            if i + 1 < len(near) and near[i + 1][0] <= last:  # searched together with the next place
                near[i + 1] = first, max(last, near[i + 1][1])
                continue
            first = max(first, done, 0)
            for hit in self.pattern.finditer(text[first:last]):
                found.append((first + hit.start(), first + hit.end(), sum(hit.fuzzy_counts)))
                done = first + hit.end()
        return found


def closest(spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Of each run of overlapping spans, the one with the fewest edits, then the longest."""
    kept: list[tuple[int, int, int, str]] = []
    for span in sorted(spans):
        if kept and span[0] < kept[-1][1]:
            kept[-1] = min(kept[-1], span, key=lambda s: (s[2], s[0] - s[1], s[3]))
        else:
            kept.append(span)
    return kept


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, n_words, phrases, notices) of every row.

    ``phrases`` holds label and first word of every exact wording, overlaps included; ``notices`` the label,
    first and last word, number of edits and text of every notice, also a changed one. Words count
    from 0. Keys of both parameters are lower-case words joined by single spaces. A null text is
    empty; repeated rows are searched one by one.
    """
    ship_code_by_value()
    exact = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

    def search_part(texts: list[bytes]) -> tuple[list, list]:
        # no piece holds a line feed, so none is found across two texts
        joined = b"\n".join(texts)
        starts = [0]
        for text in texts:
            starts.append(starts[-1] + len(text) + 1)
        known = [Notice(text, label) for text, label in notices.items()]
        spans = closest([(a, b, edits, notice.label) for notice in known for a, b, edits in notice.spans(joined)
                         if b"\n" not in joined[a:b]])
        words = {}  # places in the order of the text, so that each stretch is counted once
        at, row, count = 0, 0, 0
        hits = sorted((place, label) for phrase, label in exact for place in places(joined, phrase))
        for place in sorted({p for p, _ in hits} | {a - 1 for a, *_ in spans} | {b for _, b, *_ in spans}):
            new_row = bisect.bisect_right(starts, place) - 1
            if new_row != row:
                at, row, count = starts[new_row], new_row, 0
            count += joined.count(b" ", at, place)
            at = place
            words[place] = row, count
        found, near = [[] for _ in texts], [[] for _ in texts]
        for place, label in hits:
            row, word = words[place]
            found[row].append({"label": label, "word": word})
        for a, b, edits, label in spans:
            row, word = words[a - 1]
            near[row].append({"label": label, "first_word": word, "last_word": words[b][1] - 1, "edits": edits,
                              "text": joined[a:b].decode("utf-8", "replace")})
        return found, near

    def search(batches):
        for batch in batches:
            ids, column = batch["doc_id"], batch["text"]
            first, texts, size = 0, [], 0
            for i in range(len(column)):
                texts.append(spaced_words(column[i].as_py()))
                size += len(texts[-1])
                if size >= PART_BYTES or i == len(column) - 1:
                    found, near = search_part(texts)
                    yield pa.RecordBatch.from_arrays([
                        ids[first:i + 1], pa.array([max(t.count(b" ") - 1, 0) for t in texts], pa.int64()),
                        pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                        pa.array(near, pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), (
                            "last_word", pa.int64()), ("edits", pa.int32()), ("text", pa.string())])))],
                        names=["doc_id", "n_words", "phrases", "notices"])
                    first, texts, size = i + 1, [], 0

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(search, FOUND)


def license_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, where, and how closely the wording agrees."""
    found = find_licenses(load_table(spark, tables_dir, "documents"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base, near = F.col("phrases.label"), F.col("notices.label")
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.octet_length(n["text"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, near)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(likeness), F.lit(0.0))).alias("score"))
