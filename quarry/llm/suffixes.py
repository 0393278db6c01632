"""Removing byte strings that an earlier document holds, by merging sorted suffixes.

Sorting every suffix of a large corpus would move it fifty times over. Instead every 50-byte window
names one anchor, the 16-byte string in it with the smallest hash, so equal windows name equal
anchors. Only suffixes that start at an anchor found more than once are sorted. Each block of
documents sorts its own into runs and front-codes them: a suffix is sent as the length of the prefix
it shares with the one before, and the rest. A loser tree merges the runs. It knows how much of each
head equals the last suffix written and never compares those bytes again. The shared lengths that it
puts out tell which windows agree from their anchor on; the few bytes before it are compared by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exchange import ASKED, contains, found_elsewhere, in_blocks, ordered, pack, unpack
from quarry.llm.hashing import BASE, BYTE_CODES, INVERSE, mix, powers, repeated, slices, utf8_bytes
from quarry.plans.catalog import load_table

WINDOW, ANCHOR = 50, 16
#: Places an anchor can take in a window.
PLACES = WINDOW - ANCHOR + 1
#: Key ranges merged apart from each other, for each block; a range's suffixes are Python strings.
MERGES_PER_BLOCK = 6
#: Text of one block; its suffixes are Python strings, too.
BLOCK_BYTES = 4 << 20


def _totals(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def _ranges(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((totals[end] - totals[start]) * powers(INVERSE, len(totals))[start])


def segments(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Maximal runs of windows that name one anchor.

    Five rows: anchor, first and last window (positions), hash of the anchor, hash of all the text
    that these windows cover.
    """
    out = [np.zeros((5, 0), np.uint64)]
    for first, last in slices(ends):
        base = ends[first]
        part = data[base:ends[last]]
        if len(part) < WINDOW:
            continue
        totals = _totals(part)
        inverse = powers(INVERSE, len(part))
        grams = mix((totals[ANCHOR:] - totals[:-ANCHOR]) * inverse[:len(part) - ANCHOR + 1])
        place = np.uint64((1 << len(part).bit_length()) - 1)
        least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < PLACES:
            step = min(width, PLACES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        size = np.diff(ends[first:last + 1])
        left = np.repeat(ends[first + 1:last + 1] - base, size) - np.arange(len(part))
        window = np.flatnonzero(left >= WINDOW)
        anchor = (least[window] & place).astype(np.int64)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        low, high = window[new], window[np.append(new[1:], len(window)) - 1] if len(new) else window
        anchor = anchor[new]
        text = mix((totals[high + WINDOW] - totals[low]) * inverse[low])
        places = np.stack([anchor, low, high]) + base
        out.append(np.concatenate([places.astype(np.uint64), [grams[anchor], text]]))
    return np.concatenate(out, axis=1)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    size = min(len(a), len(b))
    x = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (x.bit_length() + 7) // 8


def front_code(run: list[bytes]) -> tuple[list[int], bytes]:
    """Shared prefix lengths of a sorted run, and all the rests in a row."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *run], run, strict=False)]
    return shared, b"".join(x[n:] for n, x in zip(shared, run, strict=True))


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> list[tuple[int, int, int]]:
    """Merge sorted runs, given with the prefix that each string shares with the one before.

    Returns (run, place in it, prefix shared with the string before) in sorted order. The inner
    nodes of the tree hold losers: the run, and how much its head shares with the winner that
    passed there. Of two heads, the one that shares more with the last output is smaller; only on
    a tie are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [run[0][0] if i < len(runs) and run[0] else None
             for i, run in enumerate([*runs, *[([], [])] * (size - len(runs))])]
    places = [0] * size
    losers = [(0, 0)] * size

    def play(a: int, a_shared: int, b: int, b_shared: int) -> tuple[int, int, int, int]:
        """Winner and what it shares with the last output; loser and what it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, a_shared, b, 0
        if x is None:
            return b, b_shared, a, 0
        if a_shared > b_shared:
            return a, a_shared, b, b_shared
        if a_shared < b_shared:
            return b, b_shared, a, a_shared
        both = common_prefix(x, y, a_shared)
        if x[both:both + 1] <= y[both:both + 1]:
            return a, a_shared, b, both
        return b, b_shared, a, both

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, 0
        a, b = build(2 * node), build(2 * node + 1)
        winner, shared, loser, both = play(*a, *b)
        losers[node] = (loser, both)
        return winner, shared

    out = []
    winner, shared = build(1)
    while heads[winner] is not None:
        place = places[winner]
        out.append((winner, place, shared))
        strings, known = runs[winner]
        place += 1
        places[winner] = place
        if place < len(strings):
            heads[winner], shared = strings[place], known[place]
        else:
            heads[winner], shared = None, 0
        node = (winner + size) >> 1
        while node:
            loser, both = losers[node]
            if heads[winner] is not None and shared > both:  # the usual case: nothing changes here
                node >>= 1
                continue
            winner, shared, loser, both = play(winner, shared, loser, both)
            losers[node] = (loser, both)
            node >>= 1
    return out


def _earlier(key: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Which entries have their key in a smaller block, too."""
    order = np.argsort(block, kind="stable")
    order = order[np.argsort(key[order], kind="stable")]
    new = np.diff(key[order], prepend=key[order[:1]] ^ np.uint64(1)) != 0
    first = block[order][np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    out = np.zeros(len(key), bool)
    out[order] = block[order] > first
    return out


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (i, position) with low[i] <= position <= high[i]."""
    size = high - low + 1
    i = np.repeat(np.arange(len(low)), size)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(size) - size, size) + low[i]


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each byte inside a 50-byte string that also occurs in a document of smaller id.

    Texts count as UTF-8 bytes, strings are judged on the input, and matches stay inside documents.
    Returns (doc_id, kept, n_bytes, n_removed, n_spans) with the remaining bytes, which may cut a
    character. A null text is empty. Rows that share an id do not count as earlier than each other;
    rows without an id come last.
    """
    blocks, buckets = in_blocks(docs, id_column, text_column, BLOCK_BYTES)
    buckets *= MERGES_PER_BLOCK

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        return pack(segments(*utf8_bytes(table["text"]))[3], key[0].as_py(), buckets)

    def send_runs(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        data, ends = utf8_bytes(table["text"])
        found = segments(data, ends)
        found = found[:, contains(np.sort(unpack(answers["keys"])), found[3])]
        found = found[:, np.argsort(found[4], kind="stable")]
        found = found[:, np.diff(found[4], prepend=~found[4][:1]) != 0]
        bucket = (((found[3] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        anchor, low, high = found[:3].astype(np.int64)
        raw = data.tobytes()
        suffixes = [raw[a:b] for a, b in zip(anchor.tolist(), (high + WINDOW).tolist(), strict=True)]
        out = {"bucket": [], "sizes": [], "rests": [], "lefts": []}
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            run = sorted(order[cuts[number]:cuts[number + 1]].tolist(), key=suffixes.__getitem__)
            shared, rests = front_code([suffixes[i] for i in run])
            sizes = np.stack([shared, [len(suffixes[i]) for i in run], (anchor - low)[run]])
            out["bucket"].append(number)
            out["sizes"].append(sizes.astype(np.uint8).tobytes())
            out["rests"].append(rests)
            out["lefts"].append(b"".join(raw[low[i]:anchor[i]] for i in run))
        return pa.table({"bucket": pa.array(out["bucket"], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(out["bucket"]), pa.int32()),
                         **{name: pa.array(out[name], pa.binary()) for name in ("sizes", "rests", "lefts")}})

    def merge(table: pa.Table) -> pa.Table:
        runs, lefts = [], []
        for row in table.select(["sizes", "rests", "lefts"]).to_pylist():
            shared, size, left = np.frombuffer(row["sizes"], np.uint8).reshape(3, -1).tolist()
            strings, before, last, at = [], [], b"", 0
            for n, length in zip(shared, size, strict=True):
                last = last[:n] + row["rests"][at:at + length - n]
                strings.append(last)
                at += length - n
            at = 0
            for length in left:
                before.append(row["lefts"][at:at + length])
                at += length
            runs.append((strings, shared))
            lefts.append(before)
        merged = merge_runs(runs)
        run, _, shared = np.array(merged, np.int64).reshape(-1, 3).T
        block = table["block"].to_numpy().astype(np.int64)[run]
        left = np.array([len(lefts[r][i]) for r, i, _ in merged], np.int64)
        right = np.array([len(runs[r][0][i]) for r, i, _ in merged], np.int64)
        data = np.frombuffer(b"".join(x for r, i, _ in merged for x in (lefts[r][i], runs[r][0][i])), np.uint8)
        start = np.cumsum(left + right) - left - right
        anchor = start + left
        totals, inverse = _totals(data), powers(INVERSE, len(data) + 1)

        def hashed(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return mix((totals[last] - totals[first]) * inverse[first])

        # text that an earlier block has whole needs no further look; nor does text without company
        text = hashed(start, start + left + right)
        mask = np.where(_earlier(text, block), np.uint64((1 << PLACES) - 1), np.uint64(0))
        group = np.cumsum(shared < ANCHOR)
        rest = np.flatnonzero(mask == 0)
        rest = rest[np.bincount(group[rest])[group[rest]] > 1] if len(rest) else rest
        for place in range(PLACES):
            has = rest[(left[rest] >= place) & (right[rest] >= WINDOW - place)]
            if len(has) > 1:
                same = np.cumsum(shared < WINDOW - place)[has].astype(np.uint64)
                key = mix(same) + hashed(anchor[has] - place, anchor[has])
                mask[has[_earlier(key, block[has])]] |= np.uint64(1 << place)
        hit = np.flatnonzero(mask)
        hit = hit[np.argsort(block[hit], kind="stable")]
        owners, cuts = np.unique(block[hit], return_index=True)
        pairs = np.stack([text[hit], mask[hit]], axis=1)
        return pa.table({"block": pa.array(owners, pa.int32()),
                         "keys": pa.array([x.tobytes() for x in np.split(pairs, cuts[1:])][:len(owners)], pa.binary())})

    def drop(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        data, ends = utf8_bytes(table["text"])
        found = segments(data, ends)
        anchor, low, high = found[:3].astype(np.int64)
        again = np.zeros(len(data) + 1, bool)
        # windows of earlier blocks
        pairs = unpack(answers["keys"]).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        known = np.flatnonzero(contains(pairs[:, 0], found[4]))
        mask = pairs[np.searchsorted(pairs[:, 0], found[4][known]), 1]
        i, window = _expand(low[known], high[known])
        again[window[(mask[i] >> (anchor[known][i] - window).astype(np.uint64)) & np.uint64(1) > 0]] = True
        # windows of earlier documents of this block
        several = np.flatnonzero(contains(repeated(found[3]), found[3]))
        _, window = _expand(low[several], high[several])
        keys = np.zeros(len(window), np.uint64)
        for first, last in slices(ends):
            a, b = np.searchsorted(window, [ends[first], ends[last]])
            if a < b:
                at = window[a:b] - ends[first]
                keys[a:b] = _ranges(_totals(data[ends[first]:ends[last]]), at, at + WINDOW)
        ids = table["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        row = np.searchsorted(ends, window, "right") - 1
        again[window[_earlier(keys, ids[row].astype(np.int64))]] = True

        total = np.concatenate([np.zeros(WINDOW, np.int64), np.cumsum(again[:len(data)])])
        gone = total[WINDOW:] > total[:len(data)]
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        edges = ends[:-1][np.diff(ends) > 0]
        starts[edges] = gone[edges]
        removed = np.concatenate([[0], np.cumsum(gone)])[ends]
        spans = np.concatenate([[0], np.cumsum(starts)])[ends]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [
            None, pa.py_buffer((ends - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": table["doc_id"], "kept": kept.cast(pa.binary()),
                         "n_bytes": np.diff(ends), "n_removed": np.diff(removed), "n_spans": np.diff(spans)})

    by_block = blocks.groupBy("block")
    shared = found_elsewhere(by_block.applyInArrow(ask_anchors, ASKED))
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        send_runs, "bucket int, block int, sizes binary, rests binary, lefts binary")
    answers = runs.groupBy("bucket").applyInArrow(merge, "block int, keys binary")
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        drop, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document without repeated strings."""
    kept = remove_repeated_strings(load_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
