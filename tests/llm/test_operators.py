"""Text operators against brute-force versions on small made-up rows, with nulls, ties and repeats."""

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailgate.llm import (
    decontaminate,
    exact_dedup,
    jobs,
    language_model,
    line_dedup,
    packing,
    passage_model,
    perspectives,
    quality,
    simhash,
    token_files,
    url_filter,
)
from trailgate.operators.components import connected_components
from trailgate.llm.huffman import Code, code_lengths
from trailgate.llm.storage import materialise
from trailgate.llm.token_ids import WordTokenizer
from trailgate.session import work_dir

DOCS = "doc_id long, text string, source string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, nulls, blanks, a missing id and a clashing extra column."""
    pick = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Ünal", "Éa"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(40)]
    texts += [texts[3], texts[3].upper().replace("É", "é"), texts[4] + " end", None, "", " \n ", texts[5]]
    rows = [(n, t, f"s{n % 3}", "x") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[6], None, None)], DOCS)


def test_exact_duplicates_over_two_batches(spark, docs):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "test-index"), 4)
    rows = [(r["doc_id"], (r["text"] or "").translate({c: c + 32 for c in range(65, 91)})) for r in docs.collect()]
    keep, size = {}, Counter(t for _, t in rows)
    for doc_id, text in rows:
        keep[text] = max(keep.get(text, -1), -1 if doc_id is None else doc_id)
    want = sorted((str(i), keep[t], size[t], i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    got = sorted((str(r[0]), *r[1:]) for r in exact_dedup.deduplicate(docs, index).collect())
    assert got == want
    later = spark.createDataFrame([(900, rows[0][1], "s", "x"), (901, "unseen", "s", "x")], DOCS)
    again = {r["doc_id"]: r for r in exact_dedup.deduplicate(later, index).collect()}
    assert (again[900]["kept"], again[900]["keep_id"], again[901]["kept"]) == (False, keep[rows[0][1]], True)
    assert index.entries().count() == len(keep) + 1


def test_simhash_links_equal_brute_force(spark):
    pick = random.Random(1)
    bits = {pick.getrandbits(64) - (1 << 63) for _ in range(30)}
    for value in list(bits):
        for _ in range(8):
            flips = sum(1 << b for b in pick.sample(range(63), pick.randint(1, 5)))
            bits.add(value ^ flips)
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(b,) for b in bits], "bits long"), 3).collect()}
    assert got == {p for p in combinations(sorted(bits), 2) if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= 3}


def test_simhash_cells_are_never_broadcast(spark):
    bits = materialise(spark.range(5).select(F.xxhash64("id").alias("bits")), "test-bits")
    plan = simhash.links(bits, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs, 3, 3).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == docs.count()
    assert by_id[40]["component_id"] == by_id[3]["component_id"] <= 3
    assert {by_id[i]["fingerprint"] for i in (43, 44, 45)} == {"0" * 16}
    assert by_id[None]["component_id"] == by_id[6]["component_id"]


def test_components(spark):
    chain = [(n, n + 1) for n in range(20)] + [(30, 31), (31, 31), (None, 4), (50, 30)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30, 50: 30}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, block_bytes):
    texts = {r["doc_id"]: decontaminate.alphanumeric_words((r["text"] or "").encode()) for r in docs.collect()}
    words = lambda i, a, b: " ".join(w.decode() for w in texts[i][a:b])
    items = [(1, words(7, 0, 9)), (2, words(9, 2, 5)), (2, words(9, 2, 5)), (3, None), (4, "!?"), (None, words(8, 0, 4))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        for window in decontaminate.windows(decontaminate.alphanumeric_words((text or "").encode()), 4):
            windows.setdefault(window, set()).add("" if item is None else str(item))
    found = decontaminate.find_benchmark_passages(docs, benchmark, 4, block_bytes=block_bytes).collect()
    assert len(found) == docs.count()
    for row in found:
        own, hit, names = texts[row["doc_id"]], set(), set()
        for window, owners in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= owners
        assert {w for s in row["spans"] for w in range(s["start"], s["stop"])} == hit
        assert (row["n_words"], row["items"]) == (len(own), sorted(names))


def test_huffman_round_trip_and_length():
    random_ids = np.random.default_rng(2).zipf(1.3, 40_000) % 3000
    for ids in (random_ids, np.zeros(3, int), np.array([], int), np.arange(1025) % 2):
        counts = np.bincount(ids, minlength=1)
        lengths = code_lengths(counts, 12)
        code = Code(lengths)
        payload, offsets = code.encode(ids)
        assert np.array_equal(code.decode(payload, len(ids), offsets), ids)
        assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths if n) <= 1


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "test-tokens")
    token_files.write(docs, folder, WordTokenizer.from_file(path), 1)
    read = token_files.read(spark, folder).orderBy("file", "block", "place").collect()
    whole = Tokenizer.from_file(path)
    encode = lambda t: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    want = sorted(((-1 if r["doc_id"] is None else r["doc_id"]), encode(r["text"])) for r in docs.collect())
    assert [((-1 if r["doc_id"] is None else r["doc_id"]), bytes(r["ids"])) for r in read] == want


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model(docs, order):
    rows = [(r["doc_id"], [None, *language_model.tokens((r["text"] or "").encode()), None]) for r in docs.collect()]
    learned = lambda i: i is not None and i % 4 != 0
    counts = Counter(tuple(t[a : a + n]) for i, t in rows if learned(i) for n in range(1, order + 1) for a in range(n == 1, len(t) - n + 1))
    single = [c for g, c in counts.items() if len(g) == 1]
    total, once, twice = sum(single), single.count(1), single.count(2)
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] - discount) / total if counts[gram] else discount * len(single) / total
        return (counts[gram] + language_model.PRIOR * probability(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    want = Counter()
    for i, t in rows:
        want[i, round(sum(math.log10(probability(tuple(t[max(0, a - order + 1) : a + 1]))) for a in range(1, len(t))), 6)] += 1
    got = language_model.score_texts(docs, "doc_id % 4 <> 0", order).collect()
    assert Counter((r["doc_id"], round(r["score"], 6)) for r in got) == want
    assert {r["train_tokens"] for r in got} == {total}


def test_production_scores_use_two_words_of_context(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    scores = lambda frame: sorted(round(r["score"], 6) for r in frame.collect())
    want = language_model.score_texts(docs, "crc32(cast(doc_id AS string)) % 10 <> 0", 3)
    assert scores(jobs.language_model_scores(spark, scratch)) == scores(want)


def test_packing_keeps_every_token_and_conflicts_apart(spark):
    pick = random.Random(4)
    rows = [(n, "big" if n % 3 == 0 else f"s{n % 7}", n % 50 if n % 5 else None, pick.randint(0, 250)) for n in range(600)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens long"), 100).collect()
    tokens, cluster, last = Counter(), {r[0]: r[2] for r in rows}, {}
    for r in sorted(placed, key=lambda r: (r["sequence"], r["start"])):
        tokens[r["doc_id"]] += r["n_tokens"]
        at, held = last.get(r["sequence"], (0, set()))
        assert r["start"] == at and at + r["n_tokens"] <= 100
        own = cluster[r["doc_id"]]
        assert own is None or own not in held
        last[r["sequence"]] = at + r["n_tokens"], held | {own}
    assert tokens == Counter({r[0]: r[3] for r in rows if r[3]})


def test_near_copies_never_share_a_sequence(spark):
    pick = random.Random(0)
    text = " ".join(f"w{pick.randrange(5000)}" for _ in range(600))
    texts = [text, text + " end", text + " stop", text]
    bits = [simhash.fingerprint(t.encode(), jobs.SIMHASH_SHINGLE) for t in texts]
    assert all(((b ^ bits[0]) & (2**64 - 1)).bit_count() <= jobs.SIMHASH_MAX_BITS for b in bits)
    # The last document occurs twice, and has no id.
    rows = [(n if n < 3 else None, t, "s") for n, t in enumerate([*texts, text])]
    placed = jobs.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(placed) == len({r["sequence"] for r in placed}) == len(rows)


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 60 and 70 open sequences; 30 fits the second exactly, and its copy must go to the first.
    assert packing.best_fit([(70, "a", 1), (60, "b", 2), (30, "c", 3), (30, "d", 3)], 100) == [(0, 0), (1, 0), (0, 70), (1, 60)]


def test_passage_model_learns_from_document_labels():
    pick = random.Random(8)
    prose = lambda n: " ".join(pick.choice(["river", "stone", "walks", "under", "light"]) for _ in range(n))
    texts, labels = [], []
    for n in range(300):
        bad = n % 2
        texts.append((prose(200) + (" $$## !!" * 70 if bad else "") + prose(60)).encode())
        labels.append(1.0 - bad)
    model = passage_model.train([passage_model.passage_features([t])[0] for t in texts[:200]], np.array(labels[:200]), epochs=15)
    assert np.mean((model.score(texts[200:]) > 0.5) == (np.array(labels[200:]) > 0.5)) > 0.95
    assert 0 <= model.score([b""])[0] <= 1


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.fit(docs, none, "quality", "true") is None
    assert docs.select(quality.quality_score(F.col("text"), None).alias("s")).distinct().collect()[0]["s"] == 0.5


def test_perspectives(spark):
    # An invented dialogue.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|>"), (1, 2, "bob", "<|im_end|>"), (1, 3, None, None)]
    rows = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {r["speaker"]: r for r in rows}
    assert set(views) == {"ann", "bob", "unknown"}
    bob = views["bob"]
    assert [bob["text"][s["start"] : s["stop"]] for s in bob["train_spans"]] == ["< |im_end|><|im_end|>\n"]
    assert bob["text"].startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=ann\nhi<|im_end|>\n<|im_start|>assistant\n")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _changed(pick, words, edits):
    """The words with so many of them replaced, left out or added."""
    other = list(words)
    for _ in range(edits):
        at = pick.randrange(len(other) + 1)
        other[at : at + pick.randint(0, 1)] = pick.choice([[], ["x"], ["new"], ["é", "y"][:1]])
    return other


def test_word_edits_equal_plain_distance(spark):
    pick = random.Random(6)
    pairs = []
    for limit in (1, 2, 5, 30):
        for edits in (0, 1, limit, limit, limit + 1, 2 * limit + 3) * 4:
            words = pick.choices(["a", "b", "é", "d d"], k=pick.randint(1, 3 * limit + 8))
            pairs.append((words, _changed(pick, words, edits), limit))
    code = lambda c: F.transform(c, lambda w: F.xxhash64(w))
    near = line_dedup.within_edits(code(F.col("a")), code(F.col("b")), F.col("n"))
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>, n int").select("a", "b", "n", near).collect()
    assert {r[3] for r in rows} == {True, False}
    assert all(is_near == (_edits(a, b) <= n) for a, b, n, is_near in rows)


def test_near_equal_lines_of_any_length_are_found(spark):
    pick = random.Random(9)
    lines = []
    for length in [9, 10, 13, 14, 19, 20, 27, 28, 39, 40, 59, 60, 61, 119, 120, 240, 619, 620, 900]:
        for spread in range(3):
            words = [f"w{pick.randrange(400)}" for _ in range(length)]
            lines.append(words)
            edits = line_dedup.edits_allowed(length)
            if spread:  # evenly spaced, which leaves the shortest stretches, with words added or left out on one side
                other = list(words)
                for n in range(edits, 0, -1):
                    at = n * length // (edits + 1)
                    other[at : at + 1] = [] if spread == 1 else ["more", other[at]]
                lines.append(other)
            lines += [_changed(pick, words, edits), _changed(pick, words, 2 * edits + 1)]
    # Many variants of one line, and lines that share only their start and end with others.
    base = [f"v{n}" for n in range(45)]
    lines += [_changed(pick, base, 1 + n % 3) for n in range(40)]
    lines += [base[:15] + [f"u{n}_{k}" for k in range(15)] + base[30:] for n in range(20)]
    lines = [" ".join(words) for words in {tuple(words): words for words in lines}.values()]
    frame = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    split = [line.split() for line in lines]
    near = []
    for a, b in combinations(range(len(lines)), 2):
        longer = max(len(split[a]), len(split[b]))
        limit = line_dedup.edits_allowed(longer)
        # Lines this far apart in their words are no candidates for the slow plain distance.
        apart = sum((Counter(split[a]) - Counter(split[b])).values())
        if longer >= line_dedup.LEAST_NEAR and apart <= limit and _edits(split[a], split[b]) <= limit:
            near.append((a, b))
    assert len(near) > 100
    found = connected_components(line_dedup.near_equal_lines(frame)).collect()
    want = connected_components(spark.createDataFrame(near, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in want}


def test_repeated_lines_are_cut(spark):
    line = "a line that is long enough to be compared by its edits"
    rows = [(1, f"{line}\nfirst text here"), (2, f"own text of two\n{line[:-1]}\nok"), (3, line + "\n" + line), (4, None), (5, "ok\nok"), (5, "ok\nok")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, cut), key=str) == [
        (1, f"{line}\nfirst text here", 0), (2, "own text of two\nok", 1), (3, "", 2), (4, None, 0), (5, "ok\nok", 0), (5, "ok\nok", 0)
    ]


def test_url_rules_and_learned_branches(spark):
    rules = [url_filter.Rule("block", "bad.org", "/x/"), url_filter.Rule("allow", "ok.bad.org", "/x/")]
    urls = [f"http://A.bad.org/x/{n}?q" for n in range(60)] + ["https://ok.bad.org/x/1", "http://bad.org/y", "nonsense", None, "http://notbad.org/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("a.bad.org", "/x/0", "bad.org/x/", "block")
    assert [got[i]["verdict"] for i in range(60, 65)] == ["allow"] * 5
    assert (got[62]["host"], got[63]["path"], got[64]["rule"]) == ("", "", None)


@pytest.mark.parametrize("times", [1, 10])
def test_url_verdicts_do_not_depend_on_table_size(spark, times):
    rules = [url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/")]
    paths = ["es/a"] * 19 + ["fr/a"] * 19 + ["de/a"]
    pages = spark.createDataFrame([(n, f"http://x.net/{p}") for n, p in enumerate(paths * times)], "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()} == {"block"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "test-index"), 2)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.deduplicate(none, index).count() == 0
    assert simhash.near_duplicates(none, 3, 3).count() == 0
    assert language_model.score_texts(none, "true", 2).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert decontaminate.find_benchmark_passages(none, benchmark).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0


def test_training_reads_every_passage(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(quality, "train", lambda bags, labels: seen.update(zip(labels, map(len, bags))))
    texts = [(1, "word " * 20_000), (2, "short")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    quality.fit(spark.createDataFrame(texts, "doc_id long, text string"), labels, "quality", "true")
    assert seen == {1: round(100_000 / passage_model.PASSAGE_BYTES), 0: 1}


def test_long_conversations_keep_their_system_message(spark):
    # An invented dialogue.
    turns = [(1, 0, "system", "be kind")] + [(1, n, "ab"[n % 2], f"line {n}") for n in range(1, 130)]
    rows = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    parts = sorted((r["speaker"], r["part"], r["n_messages"], r["text"]) for r in rows.collect())
    assert [p[:3] for p in parts] == [(who, part, n) for who in "ab" for part, n in ((0, 64), (1, 64), (2, 2))]
    assert all(p[3].startswith("<|im_start|>system\nbe kind<|im_end|>\n") for p in parts)
    assert all(f"\nline {n}<" in "".join(p[3] for p in parts if p[0] == "a") for n in range(1, 130))


def test_deep_sections_are_told_apart(spark):
    rules = [url_filter.Rule("block", "s.net", "/a/b/c/d/bad/p"), url_filter.Rule("allow", "s.net", "/a/b/c/d/good/p")]
    urls = [f"http://s.net/a/b/c/d/{part}/p" for part in ("bad", "good")] * 90 + [f"http://s.net/a/b/c/d/{part}/q" for part in ("bad", "good")] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r["path"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect() if r["rule"] is None}
    assert found == {("/a/b/c/d/bad/q", "block"), ("/a/b/c/d/good/q", "allow")}
