"""Hard negatives, whitening and token counts against brute force; all rows are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import exact_spectrum, hard_negatives, token_counts, whitening
from vitrine.llm.vectors import finite, whole_numbers

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
VECTORS = "vec_id long, label int, x array<long>, shard string, part string, scores string, rank string"
EXTRA = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def vectors():
    """Clustered whole-number vectors with many ties, one group of 60 equal ones, and labels that cut across clusters."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 7))
    x = centres[rng.integers(0, 6, 700)] + rng.integers(-6, 7, (700, 7))
    x[100:160] = x[100]
    return x, rng.integers(0, 4, 700)


def brute_force(x, labels, anchors):
    out = []
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            below = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(below[:10])]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives_equal_a_full_search(spark, vectors):
    x, labels = vectors
    rows = [(i, int(c), v.tolist(), *EXTRA) for i, (v, c) in enumerate(zip(x, labels))]
    rows += [(None, 1, [1] * 7, *EXTRA), (5000, None, [9] * 7, *EXTRA), (5010, 2, None, *EXTRA), (5020, 2, [99], *EXTRA), (5030, 2, [], *EXTRA)]
    got = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(x, labels, range(0, 700, 10))
    assert len(got) > 1000


def test_cells_come_by_bound_and_bounds_hold(vectors):
    x = vectors[0].astype(float)
    books = hard_negatives.fit_codebook(x[:, :4], 8), hard_negatives.fit_codebook(x[:, 4:], 8)
    for query in x[:20]:
        seen, scores = [], x @ query
        for found, bound in hard_negatives.MultiIndex(x, books).visit(query):
            seen += found.tolist()
            rest = np.setdiff1d(np.arange(len(x)), seen)
            assert not len(rest) or scores[rest].max() <= bound
        assert sorted(seen) == list(range(len(x)))


def test_characteristic_polynomial_and_repeated_eigenvalues():
    a = np.diag([5, 5, 5, 2, 0]).astype(object)
    turn = np.array([[1, 1, 0, 0, 0], [1, -1, 0, 0, 0], [0, 0, 1, 1, 0], [0, 0, 1, -1, 0], [0, 0, 0, 0, 1]], dtype=object)
    m = turn @ a @ turn.T
    primes = exact_spectrum.primes_below(1 << 31, exact_spectrum.coefficient_bits(m))
    polynomial = exact_spectrum.combine({p: exact_spectrum.polynomial_modulo(m, p) for p in primes})
    assert np.allclose(polynomial, np.poly(m.astype(float))[::-1])
    roots = exact_spectrum.largest_roots(polynomial, 5, int(np.trace(m)).bit_length())
    assert sum(r.count for r in roots) == 4
    axes = np.array([v for r in roots for v in exact_spectrum.eigenvectors(m, r)])
    values = np.repeat([r.middle / 2 ** r.shift for r in roots], [r.count for r in roots])
    assert np.allclose(values, np.linalg.eigvalsh(m.astype(float))[::-1][:4], rtol=1e-13)
    assert np.allclose(axes @ axes.T, np.eye(4), atol=1e-14) and np.allclose(axes @ m.astype(float), values[:, None] * axes, atol=1e-12)


@pytest.mark.parametrize("shift", [0, 1_000_000])
def test_whitened_vectors_are_those_of_the_covariance(spark, vectors, shift):
    x = vectors[0] + shift
    rows = [(i, 0, v.tolist(), *EXTRA) for i, v in enumerate(x)] + [(9, None, None, *EXTRA), (9, None, [1, None, 3, 4, 5, 6, 7], *EXTRA)]
    got = sorted(whitening.whiten(spark.createDataFrame(rows, VECTORS), 5).collect())
    away = (x - x.mean(0)).astype(float)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    want = (away @ axes / np.sqrt(values))[:, ::-1][:, :5]
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(len(x)) for c in range(1, 6)]
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want).ravel(), atol=1e-9)
    assert [r.deviation for r in got[::5]] == [int(((v * len(x) - x.sum(0)) ** 2).sum()) for v in x]
    assert np.allclose([r.explained for r in got[:5]], values[::-1][:5] / values.sum()) and got[0].identity_error < 1e-12 and got[0].n == len(x)


def test_vectors_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, 0, [3, 4], *EXTRA), (2, 0, [3, 4], *EXTRA)], VECTORS)
    for rows in (table, table.limit(0), table.filter("vec_id = 1")):
        assert whitening.whiten(rows).count() == 0 and hard_negatives.mine(rows, F.lit(True)).count() == 0
    line = spark.createDataFrame([(None, 0, [1, 1], *EXTRA), (2, 0, [3, 3], *EXTRA), (2, 0, [3, 3], *EXTRA)], VECTORS)
    got = whitening.whiten(line).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in got] == [(None, 1, 1.414213562), (2, 1, 0.707106781), (2, 1, 0.707106781)]


def test_fixed_point_vectors(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame([([0.5, -0.3],), ([nan],), ([inf, 1.0],), ([None],), (None,), ([],)], "v array<float>")
    assert [r.x for r in table.filter(finite("v")).select(whole_numbers("v", 10, 100).alias("x")).collect()] == [[105, 96], []]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")
def test_token_counts_are_the_library_s(spark, docs, corpus, odd, monkeypatch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 3_000)
    made_up = ["end <|endoftext|> next", "<|endoftext|><|endoftext|>  x", "<|endoftext", "it's  we'll  　go\n\n now ", "՘₏1\U00012550x ࢏", "\0a\r\n\t b",
               "१२३ ½ ⅷ क्षि", "🙂🙂 ​. x"]
    texts = corpus + [(1000 + i, t) for i, t in enumerate(made_up)]
    table = docs.select("doc_id", "text", "row").union(spark.createDataFrame([(1000 + i, t, "") for i, t in enumerate(made_up)], "doc_id long, text string, row string"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts}
    assert sorted(map(str, token_counts.count_tokens(odd, tokenizer).collect())) == sorted(map(str, [
        *["Row(doc_id=1, n_bytes=27, n_tokens=6)"] * 2, "Row(doc_id=None, n_bytes=27, n_tokens=5)", "Row(doc_id=None, n_bytes=0, n_tokens=0)", "Row(doc_id=2, n_bytes=0, n_tokens=0)"]))
    assert token_counts.count_tokens(odd.limit(0), tokenizer).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary")
def test_every_character_is_split_as_the_tokenizer_splits_it():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    splitter = token_counts.Splitter(tokenizer)
    for c in [*range(1, 0xD800, 7), *range(0xE000, 0x20000, 7), *range(0x2B700, 0x2B900), *range(0x323A0, 0x33480, 5)]:
        text = f"x{chr(c)}1{chr(c)}!{chr(c)} {chr(c)}  {chr(c)}x {chr(c)}{chr(c)}"
        assert list(splitter.pre_tokens(text)) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)], hex(c)
