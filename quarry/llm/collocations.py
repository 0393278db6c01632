"""Phrases whose words stand together more often than chance explains.

The suffixes of a corpus, cut after five words, form a tree in which a node's count is the sum of its
leaves. The tree is never built whole. A first pass counts the prefixes of two words. Rare ones
go, since no frequent phrase holds them, and the others are dealt into groups that fit a task's
memory. Each group then builds its part of the tree from its own suffixes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.hashing import BASE, LOWER, mix, slices, split_words, utf8_bytes
from quarry.plans.catalog import load_table
from quarry.session import scratch_path, ship_code_by_value

MIN_COUNT = 100
MAX_WORDS = 5
#: Suffixes of one part of the tree.
GROUP_ROWS = 500_000
#: Text whose prefixes or suffixes are added up before they leave a task.
PART_BYTES = 4 << 20
#: Phrases whose text is put together at once.
TEXTS = 50_000
#: Frequent prefixes are marked in this many bits. The size is fixed: a fuller table lets more rare
#: prefixes through, which costs work but changes no count.
FILTER_BITS = 1 << 26
#: Bytes that end a piece of text, which no phrase crosses, and those that end a word.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True


class Part:
    """Words of some rows, and which of them stand in one piece with the next."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, langs: np.ndarray):
        self.data = LOWER[data]
        self.words = split_words(self.data, ends, WORD_ENDS)
        row = self.words.row_of()
        self.lang = langs[row]
        piece = np.cumsum(PIECE_ENDS[self.data], dtype=np.int32)[self.words.start] if len(row) else row
        self.joined = np.zeros(len(row), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
        self.hash = mix(self.words.hash + self.lang.astype(np.uint64) * np.uint64(BASE))

    def extended(self, hashes: np.ndarray, words: int) -> np.ndarray:
        """Hashes of all phrases of ``words`` words, from those with one word less."""
        out = np.zeros(len(hashes), np.uint64)
        if len(out) >= words:
            out[:len(out) - words + 1] = mix(hashes[:len(out) - words + 1] * np.uint64(BASE) + self.words.hash[words - 1:])
        return out

    def texts(self, first: np.ndarray, count: np.ndarray) -> pa.Array:
        """The phrases of ``count`` words from word ``first`` on, joined by single spaces."""
        word = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        size = self.words.end[word] - self.words.start[word]
        at = np.repeat(self.words.start[word] - np.cumsum(size + 1) + size + 1, size + 1) + np.arange((size + 1).sum())
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[np.cumsum(size + 1) - 1] = 0x20
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(size + 1, np.cumsum(count) - count))]) if len(first) else [0]
        # the last space of each phrase is cut off
        spaced = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
            None, pa.py_buffer(np.asarray(ends, np.int64)), pa.py_buffer(out)])
        return pc.binary_slice(spaced.cast(pa.binary()), 0, -1).cast(pa.string())


def cut_long_rows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of rows of about ``PART_BYTES`` at most, cut where a piece ends, and the row each stems from."""
    cuts, owners = [ends[:1]], []
    for row in range(len(ends) - 1):
        first, last = int(ends[row]), int(ends[row + 1])
        while last - first > PART_BYTES:
            rest = first + PART_BYTES
            step = next((at + int(found[0]) for at in range(rest, last, PART_BYTES)
                         if len(found := np.flatnonzero(PIECE_ENDS[data[at:min(at + PART_BYTES, last)]]))), last - 1) + 1
            cuts.append([step])
            owners.append(row)
            first = step
        if first < last or ends[row] == last:
            cuts.append([last])
            owners.append(row)
    return np.concatenate(cuts).astype(np.int64), np.array(owners, np.int64)


def parts(batches):
    """The words of each few megabytes of text, and the languages that their codes stand for."""
    for batch in batches:
        lang = pc.fill_null(batch["lang"], "und").dictionary_encode()
        data, ends = utf8_bytes(batch["text"])
        # codes must mean the same in every task
        names = lang.dictionary
        word = split_words(*utf8_bytes(names), np.zeros(256, bool))
        codes = np.zeros(len(names), np.uint64)
        codes[word.row_of()] = word.hash
        ends, row = cut_long_rows(data, ends)
        lang = lang.take(pa.array(row))
        codes = codes[lang.indices.to_numpy()]
        for first, last in slices(ends, PART_BYTES):
            yield Part(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], codes[first:last]), lang[first:last]


def added_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, one place of each, and how often it stands."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[first]], order[first], np.diff(first, append=len(keys))


def frequent_prefixes(rows: DataFrame, min_count: int) -> DataFrame:
    """(prefix, held): hash and count of every run of two words that stands ``min_count`` times in its language."""
    def count(batches):
        for part, _ in parts(batches):
            keys, _, counts = added_up(part.extended(part.hash, 2)[part.joined])
            yield pa.record_batch({"prefix": pa.array(keys.view(np.int64)), "held": pa.array(counts)})

    # already added up as far as a task can, so they are dealt before the aggregate
    return rows.mapInArrow(count, "prefix long, held long").repartition("prefix").groupBy("prefix").agg(F.sum("held").alias("held")).where(
        F.col("held") >= min_count)


def marked(prefixes: DataFrame) -> np.ndarray:
    """A table of bits in which those of all given prefixes are set; always of the same size."""
    slot = F.pmod("prefix", F.lit(FILTER_BITS)).cast("long") + 1  # Spark counts bits from 1
    rows = prefixes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        bits[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                  min_count: int = MIN_COUNT, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, held) of all phrases of up to five words that stand ``min_count`` times in a
    language, and (lang, n) of all words.

    Letters A-Z count as lower-case. Phrases end at punctuation and line ends. A null language is
    ``und``, a null text is empty, and repeated rows count each.
    """
    spark = docs.sparkSession
    ship_code_by_value()
    rows = docs.select(docs[text_column].cast("string").alias("text"), docs[language_column].cast("string").alias("lang"))
    path = scratch_path(spark, "prefixes")
    frequent_prefixes(rows, min_count).write.parquet(path)
    prefixes = spark.read.parquet(path)
    bits = spark.sparkContext.broadcast(marked(prefixes))
    groups = max(1, math.ceil((prefixes.agg(F.sum("held")).first()[0] or 0) / group_rows))

    def suffixes(batches):
        for part, lang in parts(batches):
            pair = part.extended(part.hash, 2)
            slot = (pair & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            go_on = part.joined & ((bits.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
            depth, run, whole = np.ones(len(pair), np.int64), go_on.copy(), part.hash.copy()
            longer = part.hash
            for words in range(2, MAX_WORDS + 1):
                longer = part.extended(longer, words)
                depth += run
                whole[run] = longer[run]
                run[:-words + 1] &= go_on[words - 1:]
                run[len(run) - words + 1:] = False
            row = part.words.row_of()
            # every word counts alone, and with what follows it
            for some, words in ((np.arange(len(depth)), np.ones(len(depth), np.int64)), (np.flatnonzero(depth > 1), depth)):
                _, first, counts = added_up((part.hash if words is not depth else whole)[some])
                first = some[first]
                for k in range(0, len(first), TEXTS):
                    at = first[k:k + TEXTS]
                    yield pa.record_batch({
                        "lang": lang.take(pa.array(row[at])).cast(pa.string()), "phrase": part.texts(at, words[at]),
                        "words": pa.array(words[at], pa.int32()), "held": pa.array(counts[k:k + TEXTS]),
                        "prefix": pa.array(pair[at].view(np.int64)), "suffix": pa.array(whole[at].view(np.int64))})

    path = scratch_path(spark, "suffixes")
    rows.mapInArrow(suffixes, "lang string, phrase string, words int, held long, prefix long, suffix long").write.parquet(path)
    leaves = spark.read.parquet(path)
    single = leaves.where("words = 1").groupBy("lang", "phrase", "words").agg(F.sum("held").alias("held"))
    totals = single.groupBy("lang").agg(F.sum("held").alias("n"))

    # a prefix above the budget is dealt to several groups; there are at most as many as groups
    heavy = prefixes.where(F.col("held") > group_rows).select("prefix", F.ceil(F.col("held") / group_rows).alias("share"))
    dealt = leaves.where("words > 1").join(F.broadcast(heavy), "prefix", "left").select(
        "lang", "phrase", "held", F.col("share").isNotNull().alias("split"),
        F.pmod(F.shiftrightunsigned("prefix", 20), F.lit(groups)).alias("group"),
        F.coalesce(F.pmod("suffix", "share"), F.lit(0)).alias("share"))

    def subtree(table: pa.Table) -> pa.Table:
        return leaf_totals(table, min_count)

    nodes = dealt.groupBy("group", "share").applyInArrow(subtree, "lang string, phrase string, words int, held long")
    longer = nodes.groupBy("lang", "phrase", "words").agg(F.sum("held").alias("held"))
    return single.union(longer).where(F.col("held") >= min_count), totals


def leaf_totals(table: pa.Table, min_count: int) -> pa.Table:
    """Counts of all nodes of two words and more in the tree of the given suffixes.

    Rows are (lang, phrase, held, split). Nodes below ``min_count`` are left out, unless other groups
    hold suffixes of theirs.
    """
    words = pc.split_pattern(table["phrase"].combine_chunks(), " ")
    if isinstance(words, pa.ChunkedArray):
        words = words.combine_chunks()
    size = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    names = pc.list_flatten(words).dictionary_encode()
    lang = table["lang"].combine_chunks().dictionary_encode()
    path = np.full((len(size), MAX_WORDS + 1), -1, np.int32)
    path[:, 0] = lang.indices.to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    path[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + 1] = names.indices.to_numpy()
    order = np.lexsort(path.T[::-1])
    path, held, split = path[order], table["held"].to_numpy()[order], table["split"].to_numpy()[order]
    new = np.ones(len(path), bool)
    new[1:] = path[1:, 0] != path[:-1, 0]
    out = []
    for depth in range(1, MAX_WORDS + 1):
        new[1:] |= path[1:, depth] != path[:-1, depth]
        if depth == 1:
            continue
        first = np.flatnonzero(new)
        total = np.add.reduceat(held, first)
        kept = (path[first, depth] >= 0) & ((total >= min_count) | split[first])
        first, total = first[kept], total[kept]
        texts = [names.dictionary.take(pa.array(path[first, k])) for k in range(1, depth + 1)]
        out.append(pa.table({
            "lang": lang.dictionary.take(pa.array(path[first, 0])), "phrase": pc.binary_join_element_wise(*texts, " "),
            "words": pa.array(np.full(len(first), depth), pa.int32()), "held": pa.array(total, pa.int64())}))
    return pa.concat_tables(out)


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                 min_count: int = MIN_COUNT, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every phrase of two to five words that no longer one explains.

    ``a`` is the phrase's count. Of all ways to cut it in two, that with the lowest score is given: ``l`` and
    ``r`` are the counts of both parts, ``n`` that of all words of the language, and the score is
    1000 * a * n / (l * r), rounded down. A phrase goes if a longer one that holds it is as frequent.
    Nulls and repeated rows count as in ``phrase_counts``.
    """
    counts, totals = phrase_counts(docs, text_column, language_column, min_count, group_rows)
    path = scratch_path(docs.sparkSession, "phrases")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    phrases = counts.where("words > 1")

    def some_words(first, count):
        return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")

    # a phrase as frequent as a much longer one is as frequent as one with a single word more
    inner = phrases.where("words > 2").select("lang", F.col("held").alias("least"), F.explode(F.array(
        some_words(F.lit(1), F.col("words") - 1), some_words(F.lit(2), F.col("words") - 1))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("least").alias("least"))
    left = phrases.join(inner, ["lang", "phrase"], "left").where("least is null or least < held")
    cuts = left.select("lang", "phrase", "words", F.col("held").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", some_words(F.lit(1), F.col("k"))).withColumn("rest", some_words(F.col("k") + 1, F.col("words") - F.col("k")))
    known = counts.select("lang", "phrase", "held")
    scored = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("held").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("held").alias("r")), ["lang", "rest"]).join(totals, "lang")
    wide = "cast(cast({} as decimal(19,0)) * cast({} as decimal(19,0)) as decimal(38,0))"
    score = F.expr(f"({wide.format('a * 1000', 'n')}) div ({wide.format('l', 'r')})")
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of every language."""
    found = collocations(load_table(spark, tables_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
