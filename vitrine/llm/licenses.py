"""License notices in texts, found by MinHash bands over overlapping windows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.license_templates import NAMES, NOTICES
from vitrine.llm.rolling import PrefixHashes, mixed, sliding_least
from vitrine.llm.staging import documents, text_or_empty
from vitrine.session import ship_with_tasks

SHINGLE = 5
BANDS = 8
BLOCK = 1 << 18
# ASCII letters lower-cased, other ASCII characters a space; bytes of other scripts stay.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SALTS = np.random.default_rng(11).integers(1, 1 << 63, BANDS, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, with the places where words begin and end."""
    data = np.frombuffer(text.translate(PLAIN), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], data != 32, [False])).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    words = mixed(PrefixHashes(data).of(begins, ends))
    run = min(SHINGLE, len(words))
    total = np.zeros(max(0, len(words) - run + 1) if run else 0, np.uint64)
    for j in range(run):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(total)]
    return mixed(total), begins, ends


def matches(text: bytes, templates: list[tuple[str, np.ndarray]], least: float) -> list[tuple[str, int, int, float]]:
    """Notices in a text: name, begin and end in bytes, and the share of the notice's shingles found.

    A window as long as the notice slides over the text. It is a candidate if
    one of its 8 bands, each a min-hash, equals the notice's. A window that
    holds 0.8 of the notice's shingles has a Jaccard similarity of at least
    2/3 with it, so the bands miss it with a chance of (1/3)^8, or 0.02%.
    Candidates are then held against the notice's shingles exactly.
    """
    hashes, begins, ends = shingles(text)
    if not len(hashes):
        return []
    ranks = mixed(hashes[None, :] * SALTS[:, None])
    found, pooled = [], {}
    for name, wanted in templates:
        n = min(len(wanted), len(hashes))
        if n not in pooled:
            pooled[n] = sliding_least(ranks, n)
        bands = mixed(wanted[None, :] * SALTS[:, None]).min(1)
        best = None
        for i in np.flatnonzero((pooled[n] == bands[:, None]).any(0)):
            share = np.isin(wanted, hashes[i:i + n]).mean()
            if share < least:
                continue
            if best and i < best[0] + n:  # the same occurrence, a few words on
                best = max(best, (i, share), key=lambda b: b[1])
            else:
                found += [(name, n, *best)] if best else []
                best = (i, share)
        found += [(name, n, *best)] if best else []
    last = min(SHINGLE, len(begins)) - 1
    return [(name, int(begins[i]), int(ends[min(i + n - 1 + last, len(ends) - 1)]), float(share)) for name, n, i, share in found]


def plain_words(text: str) -> str:
    return text.encode().translate(PLAIN).decode()


SPELLED = {" ".join(plain_words(name).split()): license for license, names in NAMES.items() for name in names}
# A name within four words after a word that grants a license, so that the words between may differ.
SHORT = re.compile((r"(?<![^ ])(?:under|licen[sc]ed|released|distributed|published)(?: ++[^ ]++){0,4}? ++("
                    + "|".join(name.replace(" ", " ++") for name in sorted(SPELLED, key=len, reverse=True)) + r")(?![^ ])").encode())
SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*+([^\r\n]*)")
IDENTIFIER = re.compile(rb"(?:\b(?:AND|OR)\b|[( \t])*+([A-Za-z0-9][A-Za-z0-9.+-]*+)\)*+(?:[ \t]+WITH[ \t]+[A-Za-z0-9.+-]++\)*+)?")


def short_notices(text: bytes) -> Iterator[tuple[str, int, int]]:
    """License, begin and end in bytes of notices that only name a license, and of SPDX identifiers."""
    for m in SHORT.finditer(text.translate(PLAIN)):
        yield SPELLED[b" ".join(m[1].split()).decode()], m.start(), m.end()
    for m in SPDX.finditer(text):
        at, more = m.start(1), True
        while more and (part := IDENTIFIER.match(text, at, m.end())):
            yield part[1].decode(), m.start(), part.end(1)
            at = part.end()
            more = re.match(rb"[ \t]+(?:AND|OR)\b", text[at:at + 16])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]], least: float = 0.8) -> DataFrame:
    """A row for each license notice in each text: doc_id, license, begin, end, containment.

    Short notices that name a license in full, and SPDX identifiers, count as
    whole (containment 1) where no longer notice of that license is found.
    Places are in characters, the end exclusive. Case, punctuation and white
    space do not matter. Long texts are read in blocks that overlap by twice
    the longest notice. A null or empty text has no notices; repeated rows
    give repeated results.
    """
    for module in (__name__, "vitrine.llm.rolling", "vitrine.llm.license_templates"):
        ship_with_tasks(module)
    templates = [(name, np.unique(shingles(text.encode())[0])) for name, text in notices]
    overlap = 2 * max(len(text.encode()) for _, text in notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                seen = {}
                for at in range(0, len(text), BLOCK):
                    for name, begin, end, share in matches(text[at:at + BLOCK + overlap], templates, least):
                        seen[name, at + begin] = (at + end, share)
                for name, begin, end in short_notices(text):
                    if not any(n == name and b < end and begin < e for (n, b), (e, _) in seen.items()):
                        seen[name, begin] = (end, 1.0)
                rows += [(doc, name, len(text[:begin].decode(errors="ignore")), len(text[:end].decode(errors="ignore")), share)
                         for (name, begin), (end, share) in sorted(seen.items())]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "begin", "end", "containment"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInPandas(scan, "doc_id long, license string, begin long, end long, containment double")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(documents(spark, folder), NOTICES)
