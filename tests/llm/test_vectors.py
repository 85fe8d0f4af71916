"""Vector operators against brute force over small made-up vectors with ties, copies and broken rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailgate.llm import hard_negatives, vector_codes
from trailgate.llm.vectors import whole_vectors

ROWS = "vec_id long, embedding array<double>, label int, vector string"


@pytest.fixture(scope="module")
def made_up():
    """Clustered vectors, some repeated under other ids, one of zeros, with few distinct values so that scores tie."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 8))
    rows = [(i, (np.round((centres[i % 6] + pick.normal(size=8) * 0.4) * 8) / 8).tolist(), i % 4, "x") for i in range(400)]
    rows += [(500 + i, rows[i][1], (i + 1) % 4, "x") for i in range(40)] + [(600, [0.0] * 8, 1, "x")]
    return rows


@pytest.fixture(scope="module")
def with_broken(made_up):
    bad = [(700, None, 1, "x"), (701, [math.nan] * 8, 1, "x"), (702, [math.inf] + [0.0] * 7, 1, "x"), (703, [None] * 8, 2, "x")]
    return [*made_up, *bad, made_up[5], (None, made_up[1][1], 1, "x")]


def _kept(rows, scale):
    return {i: ([math.floor(scale * x) for x in v], label) for i, v, label, _ in rows}


def _negatives(rows, anchors):
    out = []
    for a in anchors:
        vector, label = rows[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (v, _) in rows.items()}
        first = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in first if i != a and rows[i][1] == label][:5]:
            fits = [i for i in first if rows[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("bucket,cell,part", [(2048, 8192, 2048), (16, 64, 7)])
def test_hard_negatives_equal_brute_force(spark, made_up, with_broken, monkeypatch, bucket, cell, part):
    monkeypatch.setattr(hard_negatives, "CELL_VECTORS", cell)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", part)
    vectors = whole_vectors(spark.createDataFrame([*with_broken, (800, made_up[0][1], None, "x")], ROWS), 256)
    got = hard_negatives.mine(vectors, F.col("vec_id") % 20 == 0).collect()
    want = _kept(made_up, 256)
    assert sorted(map(tuple, got)) == _negatives(want, [i for i in want if i % 20 == 0])


def test_coordinate_ranges_lose_no_vector(made_up):
    vectors = np.array([v for v, _ in _kept(made_up, 256).values()])
    bucket = hard_negatives.LengthBucket(vectors)
    fewer = 0
    for query in vectors[::7]:
        scores = vectors @ query
        for least in (1, *np.sort(scores)[[-40, -10, -1]].tolist()):
            found = bucket.candidates(query, least)
            if least > 0:
                assert set(np.flatnonzero(scores >= least)) <= set(found)
                fewer += len(found) < len(vectors) / 2
    assert fewer > 50


def _codes(rows, positions=8, entries=16):
    ids = sorted(rows)
    cut = lambda v: [v[k * len(v) // positions : (k + 1) * len(v) // positions] for k in range(positions)]
    parts = {i: cut(rows[i][0]) for i in ids}
    books = [[parts[i][k] for i in ids[:entries]] for k in range(positions)]
    near = lambda k, p: min((sum((a - b) ** 2 for a, b in zip(p, e)), j) for j, e in enumerate(books[k]))
    for _ in range(6):
        chosen = {i: [near(k, parts[i][k])[1] for k in range(positions)] for i in ids}
        for k in range(positions):
            for j in range(len(books[k])):
                own = [parts[i][k] for i in ids if chosen[i][k] == j]
                if own:
                    new = [sum(c) // len(own) for c in zip(*own)]
                    books[k] = [*books[k][:j], new, *books[k][j + 1 :]]
    final = {i: [near(k, parts[i][k]) for k in range(positions)] for i in ids}
    error = {i: sum(d for d, _ in final[i]) for i in ids}
    by_label = {}
    for i in ids:
        by_label[rows[i][1]] = by_label.get(rows[i][1], 0) + error[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{j:02x}" for _, j in final[i]), error[i], by_label[rows[i][1]], digest) for i in ids]


@pytest.mark.parametrize("positions,count", [(4, 441), (2, 441), (2, 9)])
def test_codes_equal_plain_k_means(spark, made_up, with_broken, positions, count):
    kept = made_up[:count]
    broken = with_broken[len(made_up) : -2]
    rows = [*kept, *broken, (900, kept[3][1], None, "x")]
    got = vector_codes.compress(whole_vectors(spark.createDataFrame(rows, ROWS), 64), positions).collect()
    assert sorted(map(tuple, got)) == _codes(_kept([*kept, rows[-1]], 64), positions)


def test_tree_finds_the_lowest_of_the_nearest_entries():
    pick = np.random.default_rng(8)
    for size in (1, 3, 16, 200):
        entries = pick.integers(-6, 6, (size, 3))
        parts = pick.integers(-8, 8, (500, 3))
        index, squared = vector_codes.nearest_entries(entries, parts)
        plain = ((parts[:, None] - entries) ** 2).sum(2)
        assert (index == plain.argmin(1)).all() and (squared == plain.min(1)).all()


def test_empty_tables(spark):
    none = whole_vectors(spark.createDataFrame([], ROWS), 256)
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    assert vector_codes.compress(none).count() == 0
