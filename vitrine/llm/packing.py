"""Packing documents into fixed-length token sequences beside their lexical neighbours."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, stage, text_or_empty
from vitrine.session import ship_with_tasks

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END = 0
MIX = np.uint64(0x9E3779B97F4A7C15)
SHARD_TOKENS = 4_000_000
QUERY_TERMS = 16
K1, B = 1.2, 0.75


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, in the faster of two libraries for it.

    The file names bytes by printable characters: most stand for themselves,
    the others for 256 and up in turn. In these vocabularies a merge made
    earlier has the smaller id, so ids serve as merge ranks. The name of a
    special token within a text stands for that token.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    named = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    ranks = {bytes(named[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokens(docs: DataFrame, tokenizer: str, width: str) -> DataFrame:
    """Each document's ids with the end id, and two keys that like texts tend to share.

    The keys are the least hashes of the document's ids and of its runs of
    three ids (min-hashes).
    """
    ship_with_tasks(__name__)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), np.uint32(END))
                one = ids.astype(np.uint64) * MIX
                runs = (one[:-2] * np.uint64(3) + one[1:-1] * np.uint64(5) + one[2:] * np.uint64(7)) * MIX
                rows.append((len(ids), ids.astype(width).tobytes(),
                             int(one[:-1].min() >> 1) if len(ids) > 1 else 0, int(runs.min() >> 1) if len(runs) else 0))
            made = pd.DataFrame(rows, columns=["doc_tokens", "ids", "theme", "passage"])
            made.insert(0, "doc_id", batch["doc_id"].array)
            yield made

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInPandas(encode, "doc_id long, doc_tokens long, ids binary, theme long, passage long")


def document_frequencies(encoded: DataFrame, width: str) -> dict[int, int]:
    """In how many documents each id occurs: one number for each entry of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.unique(np.frombuffer(ids, width))
                if len(found) and found[-1] >= len(total):
                    total = np.pad(total, (0, int(found[-1]) + 1 - len(total)))
                total[found] += 1
        terms = np.flatnonzero(total)
        yield pd.DataFrame({"term": terms, "n": total[terms]})

    counts = encoded.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.collect()}


class Shard:
    """A BM25 inverted index over the ids of one shard's documents."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray):
        length = np.array([len(x) for x in ids])
        found, often = np.unique(np.repeat(np.arange(len(ids)) * len(rarity), length) + np.concatenate(ids), return_counts=True)
        owner, self.terms = np.divmod(found, len(rarity))
        self.begins = np.searchsorted(owner, np.arange(len(ids) + 1))
        length, often = length.astype(np.float32), often.astype(np.float32)
        self.weights = rarity[self.terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * length[owner] / length.mean()))
        order = np.argsort(self.terms, kind="stable")
        self.posted, self.posted_weights = owner[order], self.weights[order]
        self.postings = np.searchsorted(self.terms[order], np.arange(len(rarity) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """How well each document of the shard answers the most telling ids of one."""
        own = slice(self.begins[doc], self.begins[doc + 1])
        terms = self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.postings[t], self.postings[t + 1]) for t in terms]
        return np.bincount(np.concatenate([self.posted[s] for s in spans]),
                           np.concatenate([self.posted_weights[s] for s in spans]), len(self.begins) - 1)


def filling_order(shard: Shard, lengths: np.ndarray, window: int) -> list[int]:
    """The order in which a shard's documents fill its windows.

    A window is opened by a seed document: the one cut at the end of the last
    window, or else the first unused one. Its best unused neighbours follow
    until the window is full.
    """
    unused, order, place, following = np.ones(len(lengths)), [], 0, 0
    scores = np.zeros(len(lengths))
    for _ in range(len(lengths)):
        best = int(np.argmax(scores * unused))
        if not unused[best] or scores[best] <= 0:
            while not unused[following]:
                following += 1
            best = following
        unused[best] = 0
        order.append(best)
        if place % window == 0 or place // window != (place + lengths[best]) // window:
            scores = shard.scores(best)
        place += int(lengths[best])
    return order


def sequence_ends(total: int, window: int) -> np.ndarray:
    """Where sequences end: at each full window, and the rest in powers of two, which need no padding."""
    ends = list(range(window, total + 1, window))
    rest, at = total % window, total - total % window
    while rest:
        part = 1 << (rest.bit_length() - 1)
        at, rest = at + part, rest - part
        ends.append(at)
    return np.array(ends, np.int64)


def pack(docs: DataFrame, tokenizer: str, window: int = 1024) -> DataFrame:
    """Pack the ids of all documents into sequences of at most `window` ids.

    Documents are dealt by likeness to shards of about 4 million ids; a group
    of copies larger than a shard goes to several. Each shard is indexed by
    BM25, with document frequencies over the whole corpus, and fills its
    windows as `filling_order` says. Documents are cut only at the end of a
    window, and each id is in exactly one piece.

    Returns a row for each piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset. Null texts count as empty and have just the end id;
    repeated rows are packed as often as they occur.
    """
    vocabulary = encoding(tokenizer).n_vocab
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    encoded = stage(tokens(docs, tokenizer, width), "tokens")
    total = encoded.agg(F.count("*"), F.sum("doc_tokens")).first()
    frequency = np.zeros(vocabulary)
    for term, n in document_frequencies(encoded, width).items():
        frequency[term] = n
    rarity = np.log1p((total[0] - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True)
        ids = [np.frombuffer(x, width) for x in rows["ids"]]
        order = filling_order(Shard(ids, rarity), rows["doc_tokens"].to_numpy(), window)
        lengths = rows["doc_tokens"].to_numpy()[order]
        begins = np.concatenate(([0], np.cumsum(lengths)))
        ends = sequence_ends(int(begins[-1]), window)
        cuts = np.union1d(begins, ends)
        at, until = cuts[:-1], cuts[1:]
        place = np.searchsorted(begins, at, "right") - 1
        sequence = np.searchsorted(ends, at, "right")
        start = at - begins[place]
        doc = np.array(order)[place]
        yield pd.DataFrame({
            "doc_id": rows["doc_id"].array[doc], "start": start, "length": until - at,
            "ids_crc32": [zlib.crc32(ids[d][s:s + n].astype("<u4").tobytes()) for d, s, n in zip(doc, start, until - at)],
            "doc_tokens": lengths[place], "sequence_id": (TaskContext.get().partitionId() << 32) + sequence,
            "offset": at - np.concatenate(([0], ends))[sequence],
        })

    shards = max(1, round((total[1] or 0) / SHARD_TOKENS))
    dealt = encoded.repartitionByRange(shards, "theme", "passage", F.xxhash64("doc_id")).select("doc_id", "doc_tokens", "ids")
    return dealt.mapInPandas(fill, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 ids of the byte-level vocabulary in TOKENIZER_DIR."""
    return pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
