"""Text statistics against a plain computation, and outliers planted in made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from trailgate.llm import text_outliers

DOCS = "doc_id long, text string, lang string, source string, distance string"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)
    return *counts, len(words) < 50 or 100 * len(hit) > 50 * len(words)


def _prose(pick, length):
    return " ".join("".join(pick.choices("aeinrst", k=pick.randint(2, 8))) for _ in range(length))


def test_counts_and_planted_outliers(spark):
    pick = random.Random(2)
    rows = [(i, _prose(pick, pick.randint(60, 400)), "en", f"s{i % 2}", "x") for i in range(160)]
    # A fifth of one source is junk of one kind: enough to shift a plain mean, not the core.
    junk = [(200 + i, _prose(pick, 120).replace(" ", " | "), "en", "s0", "x") for i in range(20)]
    odd = [None, "", " \n\t ", "a b c a b c a b c " * 30, "x y\nx y\n\n \nx y \U0001f600 #<>\r\n" * 3, "one", "w " * 49 + "w", "a b c d " * 2]
    odd = [(300 + i, t, None, None, "x") for i, t in enumerate(odd)] + [rows[0], (None, rows[1][1], "en", "s1", None), (400, _prose(pick, 30_000), "en", "s1", "x")]
    alone = [(500, _prose(pick, 90), "xx", "only", "x")]
    docs = [*rows, *junk, *odd, *alone]
    found = text_outliers.find_outliers(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in found))) == sorted(str((i, n, c, s, d, w, f)) for i, (n, c, s, d, w, f) in ((r[0], _plain(r[1])) for r in docs))
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert not any(kept[r[0]] for r in junk)
    assert all(kept[r[0]] for r in [*rows, *alone, (400,)])
    assert not any(r["kept"] for r in found if r["base_failed"])


def test_core_has_a_smaller_determinant_than_random_cores(spark):
    pick = np.random.default_rng(4)
    usual = pick.normal(size=(150, 4)) @ pick.normal(size=(4, 4))
    rows = np.vstack((usual, pick.normal(size=(40, 4)) + 25))
    frame = spark.createDataFrame([("l", "s", *map(float, r)) for r in rows], ["lang", "source", *text_outliers.STATISTICS])
    found = text_outliers.concentrated_estimates(frame).first()
    floor = np.diag([s[3] ** 2 for s in text_outliers.STATISTICS.values()])
    wider = text_outliers.CORE / text_outliers._chi_square(text_outliers._squared_distance_within(text_outliers.CORE, 4), 6)
    volume = lambda core: np.linalg.slogdet(np.cov(core.T, bias=True) * wider + floor)[1]
    size = int(len(rows) * text_outliers.CORE)
    best = np.inf
    for _ in range(60):
        core = rows[pick.choice(len(rows), 5, replace=False)]
        for _ in range(30):
            centre, spread = core.mean(0), np.linalg.inv(np.cov(core.T, bias=True) * wider + floor)
            away = np.einsum("ij,jk,ik->i", rows - centre, spread, rows - centre)
            core = rows[np.argsort(away)[:size]]
        best = min(best, volume(core))
    assert found["log_determinant"] <= best + 0.1
    centre = [found[f"m_{name}"] for name in text_outliers.STATISTICS]
    assert np.abs(np.array(centre) - usual.mean(0)).max() < 1


def test_empty_table(spark):
    assert text_outliers.find_outliers(spark.createDataFrame([], DOCS)).count() == 0
