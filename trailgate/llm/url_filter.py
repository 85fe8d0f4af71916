"""Judge urls by rules and, where no rule fits, by what rules say about similar urls.

A rule names a host and the start of a path; it fits the host, its subdomains, and paths that begin with
it. The longest rule that fits decides.

All urls of a host form a tree of path segments. From the top down, segments that vary are generalised
to a wildcard: those with digits, and those with too small a share of their parent's urls to be a section of the site.
Sibling branches on which rules clearly agree, by a confidence interval of the blocked share, are then
merged and pool their evidence. A url that no rule fits is blocked when the smoothed share of blocked
urls in its branch is high. Urls that no rule judged, and a few more for smoothing, count as blocked to the
share of the branch above, and as half blocked at the top. So a branch without judged urls takes the share of its
parent, and a path that ends at a branch has the share of that branch.

Null urls and urls without "://" have an empty host and path and form a branch of their own. Everything is counted
per path shape first, so a host with a third of all urls is a few rows when its tree is built. The tree is
built level by level until no path has a further segment. Repeated rows each count.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgate.llm.storage import materialise

SECTION_SHARE = 0.05
SMOOTHING = 10.0
PURITY = 0.8


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and path; both empty for a null url or one without "://"."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Index in ``rules`` of the longest rule that fits; null when none does."""
    found = F.lit(None).cast("int")
    for index, rule in sorted(enumerate(rules), key=lambda r: len(r[1].host + r[1].path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, index).otherwise(found)
    return found


def _share_bounds(blocked: Column, judged: Column) -> tuple[Column, Column]:
    """95 % Wilson interval of the blocked share."""
    z = 1.96
    share = blocked / judged
    centre = share + z * z / (2 * judged)
    half = z * F.sqrt(share * (1 - share) / judged + z * z / (4 * judged * judged))
    scale = 1 + z * z / judged
    return (centre - half) / scale, (centre + half) / scale


def _purity(urls: Column, judged: Column, blocked: Column, above: Column) -> Column:
    """Blocked share, with unjudged urls and ``SMOOTHING`` more blocked to the share ``above``."""
    return (blocked + (urls - judged + SMOOTHING) * above) / (urls + SMOOTHING)


def branches(shapes: DataFrame) -> DataFrame:
    """Template, merged branch and its purity for every path shape (host, shape, urls, judged, blocked)."""
    top = _purity(F.sum("urls"), F.sum("judged"), F.sum("blocked"), F.lit(0.5))
    hosts = shapes.groupBy("host").agg(F.sum("urls").alias("branch_urls"), top.alias("purity"))
    tree = shapes.join(hosts, "host").select("*", F.lit("").alias("template"), F.lit("").alias("branch"))
    ended = []
    for level in range(1, (shapes.agg(F.max(F.size("shape"))).first()[0] or 0) + 1):
        # Paths without a further segment keep the branch and purity that they have.
        ended.append(tree.where(F.size("shape") < level))
        tree = tree.where(F.size("shape") >= level)
        tree = tree.withColumn("segment", F.try_element_at("shape", F.lit(level)))
        sections = tree.groupBy("host", "branch", "segment").agg(F.sum("urls").alias("section_urls"))
        tree = tree.join(
            sections.select(F.col("host").alias("h"), F.col("branch").alias("b"), F.col("segment").alias("s"), "section_urls"),
            (F.col("host") == F.col("h")) & (F.col("branch") == F.col("b")) & F.col("segment").eqNullSafe(F.col("s")),
        )
        general = F.when((F.col("section_urls") < SECTION_SHARE * F.col("branch_urls")) & F.col("segment").isNotNull(), "*").otherwise(F.col("segment"))
        tree = tree.withColumn("segment", general).drop("h", "b", "s", "section_urls")
        siblings = tree.groupBy("host", "branch", "segment").agg(
            F.sum("judged").alias("j"), F.sum("blocked").alias("k"), F.sum("urls").alias("u"), F.max("purity").alias("above")
        )
        low, high = _share_bounds(F.col("k"), F.nullif(F.col("j"), F.lit(0)))
        alike = F.when(F.col("segment").isNull(), None).when(low > 0.5, "(blocked)").when(high < 0.5, "(allowed)").otherwise(F.col("segment"))
        merged = siblings.select(
            F.col("host").alias("h"), F.col("branch").alias("b"), F.col("segment").alias("s"), alike.alias("merged"), "j", "k", "u", "above"
        )
        # A branch has few sections, as each has a share of its urls.
        alike = Window.partitionBy("h", "b", "merged")
        urls, judged, blocked = (F.sum(c).over(alike) for c in "ujk")
        purity = F.when(F.col("s").isNull(), F.col("above")).otherwise(_purity(urls, judged, blocked, F.col("above")))
        merged = merged.select("h", "b", "s", "merged", urls.alias("branch_urls"), purity.alias("purity"))
        tree = (
            tree.drop("branch_urls", "purity").join(merged, (F.col("host") == F.col("h")) & (F.col("branch") == F.col("b")) & F.col("segment").eqNullSafe(F.col("s")))
            .withColumn("template", F.concat_ws("/", "template", "segment"))
            .withColumn("branch", F.concat_ws("/", "branch", "merged"))
            .drop("h", "b", "s", "merged", "segment")
        )
        # Each level reads the one above several times, so its plan must not contain that one's.
        tree = materialise(tree, "url-tree")
    columns = ("host", "shape", "template", "branch", "purity")
    return reduce(DataFrame.union, (part.select(*columns) for part in (*ended, tree)))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Returns page_id, host, path, rule (text of the rule that decided, or null), verdict ("allow" or
    "block"), template (the url's path with wildcards) and purity (smoothed blocked share of its branch)."""
    host, path = url_parts(F.col(url))
    judged = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    texts = F.array(*(F.lit(r.host + r.path) for r in rules)).cast("array<string>")
    verdicts = F.array(*(F.lit(r.verdict) for r in rules)).cast("array<string>")
    number = longest_rule(F.col("host"), F.col("path"), rules) + 1
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    judged = judged.select(
        "*",
        F.try_element_at(texts, number).alias("rule"),
        F.try_element_at(verdicts, number).alias("ruled"),
        F.transform(segments, lambda s: F.regexp_replace(s, r"^[^.]*[0-9][^.]*", "*")).alias("shape"),
    )
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("ruled").alias("judged"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    tree = branches(materialise(shapes, "url-shapes"))
    known = tree.select("host", "shape", "template", "purity")
    learned = F.when(F.col("purity") >= PURITY, "block").otherwise("allow")
    return judged.join(known, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity"
    )
