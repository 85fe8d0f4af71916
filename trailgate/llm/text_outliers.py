"""Reject texts whose statistics are unlike those of their language and source.

Each text is described by a vector of transformed statistics: the length of its words and its shares of
symbols, repeated lines and repeated phrases. For every language and source, the centre and covariance
of these vectors are estimated by the minimum covariance determinant: of the texts, the most concentrated
three quarters decide, so that up to a quarter of junk does not shift what counts as usual. A text is
rejected when its Mahalanobis distance from that centre is one that fewer than one usual text in ten
thousand has.

The estimate starts from medians and quartiles, and again from plain means and covariances, and
repeats: take the three quarters nearest to the centre, estimate anew from these. The determinant falls
with every step; the start that ends with the smaller one counts. Only sums and quantile sketches for each language and
source are shuffled, so a source that holds most texts is no larger a task than others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgate.llm.expressions import SPACE, once, words_of
from trailgate.llm.storage import broadcast_if_small, materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Share of the texts of a group that the estimate rests on.
CORE = 0.75
#: Share of usual texts that may be rejected.
TAIL = 1e-4
MAX_STEPS = 12

#: Statistics and the least spread each is taken to have. Most texts have no symbol and repeat nothing; without it the
#: first one that does would be infinitely far from them.
STATISTICS = {
    "word_length": (F.log, "word_chars", "n_words", 0.05),
    "symbols": (F.sqrt, "n_symbols", "n_words", 0.1),
    "repeated_lines": (F.sqrt, "n_dup_lines", "n_lines", 0.25),
    "repeated_words": (F.sqrt, "n_repeat_words", "n_words", 0.2),
}
_NAMES = list(STATISTICS)
_PAIRS = [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[: i + 1]]
_GROUP = ["lang", "source"]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more in ``words``.

    Runs are compared by 64-bit hashes.
    """

    def starts(found: Column) -> Column:
        """Where repeated runs start, in order: neighbours once all runs are sorted by hash."""
        again = F.filter(
            F.transform(
                found,
                lambda run, i: F.when(
                    (run["hash"] == F.get(found, i - 1)["hash"]) | (run["hash"] == F.get(found, i + 1)["hash"]),
                    run["at"],
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return F.array_sort(again)

    def runs(of: Column) -> Column:
        hashed = F.transform(
            of, lambda word, i: F.struct(F.xxhash64(word, *(F.get(of, i + k) for k in range(1, window))).alias("hash"), i.alias("at"))
        )
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(of) - (window - 1), F.lit(0))))

    def covered(at: Column) -> Column:
        """Words under runs that may overlap: each adds those up to the next one's start."""
        own = F.transform(at, lambda start, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - start, F.lit(window))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    return once(words, lambda of: once(runs(of), lambda found: once(starts(found), covered)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of a whole text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    size = lambda of: F.size(of).cast("long")
    return {
        "_counts": once(words_of(text), lambda words: F.struct(size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"))),
        "_lines": once(lines, lambda of: F.struct(size(of).alias("n_lines"), (size(of) - size(F.array_distinct(of))).alias("n_dup_lines"))),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
    }


def _chi_square(x: float, dimensions: int) -> float:
    """Share of usual vectors within the squared distance ``x``; for even numbers of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))


def _squared_distance_within(share: float, dimensions: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, dimensions) < share else (low, middle)
    return high


def _factored(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each covariance (l_a_b) and the logarithm of its determinant."""
    p = len(_NAMES)
    # The core is narrower than the whole; this makes up for it where vectors are normally distributed.
    wider = CORE / _chi_square(_squared_distance_within(CORE, p), p + 2)
    for a, b in _PAIRS:
        rest = F.col(f"c_{a}_{b}") * wider + (STATISTICS[a][3] ** 2 if a == b else 0)
        for k in _NAMES[: _NAMES.index(b)]:
            rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
        estimates = estimates.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    volume = sum((2 * F.ln(F.col(f"l_{a}_{a}")) for a in _NAMES), F.lit(0.0))
    return estimates.withColumn("log_determinant", volume)


def _with_distance(rows: DataFrame, estimates: DataFrame, key: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from the centre of its group; null without one."""
    joined = rows.join(broadcast_if_small(estimates), key, "left")
    total = F.lit(0.0)
    for a in _NAMES:
        rest = F.col(a) - F.col(f"m_{a}")
        for b in _NAMES[: _NAMES.index(a)]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
        total = total + F.col(f"z_{a}") * F.col(f"z_{a}")
    return joined.withColumn("distance", total).select(*rows.columns, "distance")


def _moments(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(F.avg(a).alias(f"m_{a}") for a in _NAMES), *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in _PAIRS)
    )


def _quartiles(rows: DataFrame) -> DataFrame:
    """Medians, and variances from the distance between quartiles (1.349 standard deviations)."""
    found = rows.groupBy(*_GROUP).agg(*(F.percentile_approx(a, [0.25, 0.5, 0.75], 10000).alias(a) for a in _NAMES))
    variance = {a: F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) for a in _NAMES}
    return found.select(
        *_GROUP,
        *(F.col(a)[1].alias(f"m_{a}") for a in _NAMES),
        *((variance[a] if a == b else F.lit(0.0)).alias(f"c_{a}_{b}") for a, b in _PAIRS),
    )


def concentrated_estimates(rows: DataFrame) -> DataFrame:
    """Centre and factored covariance of the most concentrated core of each language and source.

    ``rows`` has the columns lang, source (neither null) and those of STATISTICS.
    """
    key = [*_GROUP, "start"]
    first = _quartiles(rows).withColumn("start", F.lit(0)).unionByName(_moments(rows, _GROUP).withColumn("start", F.lit(1)))
    estimates = materialise(_factored(first), "outlier-estimates")
    both = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    volume = None
    for _ in range(MAX_STEPS):
        near = _with_distance(both, estimates, key)
        limits = materialise(near.groupBy(*key).agg(F.percentile_approx("distance", CORE, 10000).alias("limit")), "outlier-limits")
        core = near.join(broadcast_if_small(limits), key).where("distance <= limit")
        estimates = materialise(_factored(_moments(core, key)), "outlier-estimates")
        last, volume = volume, estimates.agg(F.sum("log_determinant")).first()[0]
        if volume is None or last is not None and abs(last - volume) <= 1e-6 * max(1.0, abs(volume)):
            break
    best = estimates.groupBy(*_GROUP).agg(F.min(F.struct("log_determinant", "start")).alias("best"))
    best = best.select(*_GROUP, F.col("best.start").alias("start"))
    return materialise(estimates.join(best, key).drop("start"), "outlier-estimates")


def find_outliers(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns one row for each: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under
    50 words, or over half of them in repeated runs of three), distance (squared, from the centre of its
    language and source; null if base_failed) and kept.

    A null text has no words and fails. A null language or source counts as an empty one. Texts that
    fail take no part in the estimates. A text alone in its group is its centre and is kept. Repeated
    rows are judged as often as they occur. An empty table gives an empty result.
    """
    counted = docs.select(
        "doc_id",
        *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(g) for g in _GROUP),
        *(value.alias(name) for name, value in text_statistics(F.col("text")).items()),
    ).select("doc_id", *_GROUP, "_counts.*", "_lines.*", "word_chars", "n_symbols")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = materialise(counted.withColumn("base_failed", failed), "text-statistics")
    vectors = {
        name: F.when(~F.col("base_failed"), change(F.col(part) / F.col(whole)))
        for name, (change, part, whole, _) in STATISTICS.items()
    }
    rows = judged.withColumns(vectors)
    estimates = concentrated_estimates(rows.where("NOT base_failed").select(*_GROUP, *_NAMES))
    limit = _squared_distance_within(1 - TAIL, len(_NAMES))
    return _with_distance(rows, estimates, _GROUP).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"),
        "distance",
    )
