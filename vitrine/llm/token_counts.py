"""How many tokens each document has, counting every distinct pre-token once."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from vitrine.llm.staging import documents, stage, text_or_empty
from vitrine.session import ship_with_tasks

# How byte-level BPE tokenizers of this family split text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_CHARS = 8_000_000
BUCKETS = 4096


class Splitter:
    """Cuts texts into the pre-tokens of a byte-level tokenizer.

    A regular expression does so several times faster than the tokenizer, but
    may know letters and digits of another Unicode version. Texts with a
    character that two sources here class differently go to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        kind = tokenizer.pre_tokenizer
        if tokenizer.normalizer is not None or not isinstance(kind, pre_tokenizers.ByteLevel) or kind.add_prefix_space or not kind.use_regex:
            raise ValueError("only byte-level tokenizers that leave the text as it is can be counted by pre-tokens")
        added = tokenizer.get_added_tokens_decoder().values()
        if any(x.lstrip or x.rstrip or x.single_word for x in added):
            raise ValueError("special names that take in white space or need word limits are not supported")
        self.library = kind
        self.names = sorted((x.content for x in added), key=len, reverse=True)
        chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
        matched = set(regex.findall(r"[\p{L}\p{N}]", "".join(chars)))
        self.unsure = {c for c in chars if (unicodedata.category(c)[0] in "LN") != (c in matched)}

    def parts(self, text: str) -> tuple[list[str], int]:
        """The text between special names, and how many names it has."""
        if not any(name in text for name in self.names):
            return [text], 0
        between = regex.split("|".join(map(regex.escape, self.names)), text)
        return between, len(between) - 1

    def pre_tokens(self, text: str) -> Iterator[str]:
        if text.isascii() or self.unsure.isdisjoint(text):
            return (match[0] for match in regex.finditer(PRE_TOKEN, text))
        return (text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text))


def packed(values: np.ndarray) -> bytes:
    """Small whole numbers with the bytes of equal rank side by side, which compresses well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def listed(tokens: list[str]) -> dict:
    return {"text": "".join(tokens), "lengths": packed(np.array([len(t) for t in tokens]))}


def unlisted(text: str, lengths: bytes) -> list[str]:
    ends = np.cumsum(unpacked(lengths)).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


FREQUENCIES = ("block long, doc_ids array<long>, n_bytes array<long>, names array<long>, sizes array<int>, steps binary, counts binary, "
               "buckets array<struct<bucket:int, text:string, lengths:binary>>")


def block_row(block: int, rows: list[tuple], seen: dict[str, int]) -> dict:
    """The frequencies of a block's documents, with its pre-tokens numbered anew, bucket by bucket."""
    ids, n_bytes, names, found = zip(*rows)
    sizes = [len(numbers) for numbers, _ in found]
    numbers, counts = (np.concatenate(x) for x in zip(*found))
    tokens = list(seen)
    bucket = np.array([zlib.crc32(t.encode()) % BUCKETS for t in tokens], np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(tokens), np.int64)
    place[order] = np.arange(len(tokens))
    key = np.repeat(np.arange(len(rows)), sizes) << 32 | place[numbers]
    by_place = np.argsort(key)
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    buckets = [{"bucket": int(bucket[part[0]])} | listed([tokens[i] for i in part]) for part in np.split(order, starts[1:]) if len(part)]
    return {"block": block, "doc_ids": ids, "n_bytes": n_bytes, "names": names, "sizes": sizes,
            "steps": packed(np.diff(key[by_place] & 0xFFFFFFFF, prepend=0)), "counts": packed(counts[by_place]), "buckets": buckets}


def frequencies(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """How often each pre-token occurs in each document, a block of documents in a row.

    A block holds about 8 million characters, or one longer text. Its row lists
    its distinct pre-tokens once, in buckets by a hash. For each document in
    turn, `sizes` says how many of them it has, `steps` which ones (as
    differences) and `counts` how often.
    """
    spark = texts.sparkSession
    schema = to_arrow_schema(spark.createDataFrame([], FREQUENCIES).schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        rows, chars, seen = [], 0, defaultdict()
        seen.default_factory = seen.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                between, special = splitter.parts(text)
                numbers = np.fromiter((seen[token] for part in between for token in splitter.pre_tokens(part)), np.int32)
                rows.append((doc_id, len(text.encode()), special, np.unique(numbers, return_counts=True)))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist([block_row(block, rows, seen)], schema)
                    block, chars = block + 1, 0
                    rows.clear()
                    seen.clear()
        if rows:
            yield pa.RecordBatch.from_pylist([block_row(block, rows, seen)], schema)

    return texts.mapInArrow(split, FREQUENCIES)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens.

    The counts are those of `tokenizer.encode(text, add_special_tokens=False)`,
    so a special token's name within a text is one token. Each distinct
    pre-token of the corpus is encoded once, and its number of pieces goes to
    the blocks of documents that hold it; ids are never kept. Null texts count
    as empty, with no tokens, and repeated rows each have their own result.
    """
    ship_with_tasks(__name__)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    blocks = stage(frequencies(texts, Splitter(tokenizer)), "pre-tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, current = {}, None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["bucket"] != current:
                    pieces, current = {}, row["bucket"]
                tokens = unlisted(row.pop("text"), row.pop("lengths"))
                for token in tokens:
                    if token not in pieces:
                        pieces[token] = len(tokenizer.encode(token, add_special_tokens=False))
                row["pieces"] = packed(np.array([pieces[token] for token in tokens]))
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"block": pa.int64(), "bucket": pa.int32(), "pieces": pa.binary()}.items()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                pieces = np.concatenate([np.zeros(0, np.int64), *[unpacked(part) for part in row["pieces"] or []]])
                each = pieces[np.cumsum(unpacked(row["steps"]))] * unpacked(row["counts"])
                tokens = np.bincount(np.repeat(np.arange(len(row["sizes"])), row["sizes"]), each, len(row["sizes"])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": pa.array(row["n_bytes"], pa.int64()),
                                                  "n_tokens": tokens + row["names"]})

    buckets = blocks.select("block", F.inline("buckets")).repartition("bucket").sortWithinPartitions("bucket")
    encoded = buckets.mapInArrow(encode, "block long, bucket int, pieces binary")
    by_block = encoded.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "pieces")))["pieces"].alias("pieces"))
    return blocks.drop("buckets").join(by_block, "block", "left").mapInArrow(add_up, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens of the vocabulary in TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(documents(spark, folder), tokenizer).withColumn("over_limit", F.col("n_tokens") > 512)
