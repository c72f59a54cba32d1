"""Removing long passages that occurred before, by a hash-compared suffix sort.

A corpus has as many suffixes as bytes, too many to sort in one place. So
each 100-byte window is assigned to an anchor: the 24-byte part of it with the
least hash. Equal windows have equal anchors at the same place, and
neighbouring windows mostly share one. Windows are first compared by whole
anchor ranges; only where two ranges with the same anchor differ, at the edges
of a repeated passage, are their suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.rolling import BASES, PrefixHashes, mixed, sliding_least
from vitrine.llm.staging import documents, stage, text_key, text_or_empty
from vitrine.session import ship_with_tasks

LENGTH = 100
ANCHOR = 24
ENDS = np.concatenate((np.arange(8), np.arange(LENGTH - 8, LENGTH)))
BLOCK = 1 << 18
BYTES_AT_ONCE = 4 << 20
ROWS_AT_ONCE = 10_000
PLACE = np.uint64((1 << 20) - 1)


def anchor_ranges(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of neighbouring windows with one anchor: anchor hash, first window, windows, anchor place.

    Long texts are read a block of windows at a time.
    """
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        data = np.frombuffer(text[at:at + BLOCK + LENGTH - 1], np.uint8)
        hashes = mixed(PrefixHashes(data).runs(ANCHOR))
        ranked = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_least(ranked, LENGTH - ANCHOR + 1) & PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        yield hashes[anchors[first]].view(np.int64), first + at, np.diff(np.append(first, len(anchors))), anchors[first] + at


def common_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, 100 at most, the strings at a and b share: a binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_sort(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Sort the suffixes within each segment by their first 100 bytes: a mergesort of all segments at once.

    `segments` numbers the segment of each suffix, in ascending order. Each
    pass merges neighbouring runs: every suffix finds its place in the other
    run by binary search, comparing by common length. Equal ones keep their order.
    """
    order = np.arange(len(starts))
    begin = np.searchsorted(segments, segments)
    end = np.searchsorted(segments, segments, "right")
    width = 1
    while width < (end - begin).max(initial=0):
        place = np.arange(len(order))
        run = (place - begin) // width
        other = begin + (run ^ 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        base = low.copy()
        right = (run & 1) == 1
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            own, against = starts[order[active]], starts[order[middle]]
            shared = common_length(hashes, own, against)
            at = np.minimum(shared, LENGTH - 1)
            ours, theirs = data[own + at].astype(np.int16), data[against + at].astype(np.int16)
            after = np.where(shared == LENGTH, right[active], theirs < ours)
            low[active] = np.where(after, middle + 1, low[active])
            high[active] = np.where(after, high[active], middle)
            active = active[low[active] < high[active]]
        merged = begin + (run & ~1) * width + (place - begin - run * width) + (low - base)
        sorted_ = np.empty_like(order)
        sorted_[merged] = order
        order = sorted_
        width *= 2
    return order


def repeated_windows(parts: list[bytes], segments: np.ndarray, part: np.ndarray, offset: np.ndarray, base: int = 0) -> np.ndarray:
    """Which windows equal an earlier one of their segment; windows come in order of segment and place.

    Segments are first split by the 8 bytes at both ends of a window, and
    windows that are alone then need no sorting. If two windows with equal
    hashes turn out to have different bytes, all is done again with hashes of
    another base.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))[part] + offset
    repeated = np.zeros(len(starts), bool)
    ends = data[starts[:, None] + ENDS].view(np.uint64)
    found = np.lexsort((ends[:, 1], ends[:, 0], segments))
    keys = np.column_stack((segments.astype(np.uint64), ends))[found]
    segment = np.cumsum(np.concatenate(([False], (keys[1:] != keys[:-1]).any(1)))[:len(keys)])
    shared = np.bincount(segment)[segment] > 1
    found, segment = found[shared], segment[shared]
    starts = starts[found]
    hashes = PrefixHashes(data, BASES[base])
    order = suffix_sort(data, hashes, starts, segment)
    before, after = order[:-1], order[1:]
    near = np.flatnonzero(segment[before] == segment[after])
    same = near[common_length(hashes, starts[before[near]], starts[after[near]]) == LENGTH]
    for k in range(0, len(same), BLOCK):
        some = same[k:k + BLOCK, None]
        if (data[starts[before[some]] + np.arange(LENGTH)] != data[starts[after[some]] + np.arange(LENGTH)]).any():
            return repeated_windows(parts, segments, part, offset, base + 1)
    repeated[found[after[same]]] = True  # equal windows keep their order, so the first of them is the earliest
    return repeated


def _first_of_each(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows by anchor, bytes, document and place, and which are the first with their bytes.

    A range that comes twice is from a repeated row, which is the same document.
    """
    rows = rows.sort_values(["anchor", "bytes", "doc", "first"], ignore_index=True)
    rows = rows.drop_duplicates(["anchor", "bytes", "doc", "first"], ignore_index=True)
    return rows, ~rows.duplicated(["anchor", "bytes"]).to_numpy()


ROW = "anchor long, bytes long, doc long, first long, windows int, lead int, open boolean"


def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchor ranges of texts. Ranges that repeat one among the last few megabytes are marked as settled at once,
    and dealt by document, so a passage in very many documents sends few rows to its anchor."""
    def settled(made: list[pd.DataFrame]) -> pd.DataFrame:
        rows, new = _first_of_each(pd.concat(made, ignore_index=True))
        return pd.concat([rows[new].assign(open=True), merged_ranges(rows[~new])], ignore_index=True)

    made, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            size += len(text)
            for anchor, first, windows, place in anchor_ranges(text):
                spans = zip(first.tolist(), (first + windows + LENGTH - 1).tolist())
                digests = np.array([xxhash.xxh3_64_intdigest(text[i:j]) for i, j in spans], np.uint64).view(np.int64)
                made.append(pd.DataFrame({"anchor": anchor, "bytes": digests, "doc": doc, "first": first,
                                          "windows": windows.astype(np.int32), "lead": (place - first).astype(np.int32)}))
            if made and size >= BYTES_AT_ONCE:
                yield settled(made)
                made, size = [], 0
    if made:
        yield settled(made)


def merged_ranges(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows of each document as few rows: neighbouring ranges become one."""
    rows = rows.sort_values(["doc", "first"], ignore_index=True)
    doc, first, windows = (rows[c].to_numpy() for c in ("doc", "first", "windows"))
    starts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + windows[:-1])))[:len(rows)])
    total = np.add.reduceat(windows, starts) if len(starts) else windows
    return pd.DataFrame({"anchor": doc[starts], "bytes": 0, "doc": doc[starts], "first": first[starts],
                         "windows": total.astype(np.int32), "lead": np.int32(0), "open": False})


def between_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by anchor, some thousands at a time, each anchor's rows together."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
        if size >= ROWS_AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            if last:
                yield rows[:last]
            held, size = [rows[last:]], len(rows) - last
    if held:
        yield pd.concat(held, ignore_index=True)


def compare_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settles ranges with equal bytes; leaves open those whose anchor also has other bytes."""
    for rows in between_anchors(batches):
        done = rows[~rows["open"]]
        rows, new = _first_of_each(rows[rows["open"]])
        left = rows[new]
        yield pd.concat([done, merged_ranges(rows[~new]), left[left.duplicated("anchor", keep=False)]], ignore_index=True)


def cut_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each open range of a document."""
    for batch in batches:
        rows = [(r["anchor"], doc, r["first"], r["windows"], r["lead"], text[r["first"]:r["first"] + r["windows"] + LENGTH - 1])
                for doc, text, ranges in zip(batch["doc"], batch["text"], batch["ranges"]) for r in ranges]
        yield pd.DataFrame(rows, columns=["anchor", "doc", "first", "windows", "lead", "part"])


def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated windows among open ranges, by anchor."""
    for rows in between_anchors(batches):
        yield repeated_among(rows)


def repeated_among(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["anchor", "doc", "first"], ignore_index=True)
    rows = rows.drop_duplicates(["anchor", "doc", "first"], ignore_index=True)
    windows = rows["windows"].to_numpy()
    part = np.repeat(np.arange(len(rows)), windows)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Equal windows have their anchor at the same place, so only those are compared.
    place = rows["lead"].to_numpy()[part] - offset
    anchor = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1][part]
    order = np.lexsort((part, place, anchor))
    segment = (anchor * (2 * LENGTH) + place)[order]
    repeated = repeated_windows(rows["part"].tolist(), segment, part[order], offset[order])
    found = order[repeated]
    return merged_ranges(pd.DataFrame({"doc": rows["doc"].to_numpy()[part[found]], "first": rows["first"].to_numpy()[part[found]] + offset[found],
                                       "windows": np.ones(len(found), np.int32)}))


def strip(text: bytes, firsts: np.ndarray, windows: np.ndarray) -> tuple[bytes, int]:
    """A text without the bytes of the repeated windows, and how many runs of bytes went."""
    order = np.argsort(firsts, kind="stable")
    begins, ends = firsts[order], np.maximum.accumulate((firsts + windows + LENGTH - 1)[order])
    new = np.concatenate(([True], begins[1:] > ends[:-1]))
    begins, ends = begins[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
    kept = [text[i:j] for i, j in zip([0, *ends.tolist()], [*begins.tolist(), len(text)])]
    return b"".join(kept), len(begins)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text, in UTF-8, without the bytes of 100-byte strings that started earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier place in the same document.
    Overlapping strings count, and all are judged on the texts as given.
    Returns doc_id, n_bytes, n_spans and kept (the bytes that are left). Null
    texts count as empty. Exactly repeated rows are one document and give equal
    results. Documents without an id come before the others, in the order of
    a hash of their text.
    """
    for module in (__name__, "vitrine.llm.rolling"):
        ship_with_tasks(module)
    unnamed = F.shiftrightunsigned(text_key(), 1) + F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                        text_or_empty().cast("binary").alias("text"))
    plain = texts.select("doc", "text")
    compared = stage(plain.mapInPandas(find_anchors, ROW).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare_anchors, ROW), "anchors")
    open_ = compared.filter("open").groupBy("doc").agg(F.collect_list(F.struct("anchor", "first", "windows", "lead")).alias("ranges"))
    parts = plain.join(open_, "doc").mapInPandas(cut_ranges, "anchor long, doc long, first long, windows int, lead int, part binary")
    edges = stage(parts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort_suffixes, ROW), "edges")
    ranges = compared.filter("not open").select("doc", "first", "windows").union(edges.select("doc", "first", "windows"))
    ranges = ranges.groupBy("doc").agg(F.collect_list("first").alias("firsts"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(t, 0) if f is None else strip(t, np.asarray(f, np.int64), np.asarray(w, np.int64))
                    for t, f, w in zip(batch["text"], batch["firsts"], batch["windows"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_bytes": [len(t) for t in batch["text"]],
                                "n_spans": [n for _, n in done], "kept": [k for k, _ in done]})

    return texts.join(ranges, "doc", "left").select("doc_id", "text", "firsts", "windows").mapInPandas(
        cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = without_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
