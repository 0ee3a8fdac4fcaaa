"""URL filter: a list of rules, extended by association rules mined from the URLs it judges.

A rule names a host (with its subdomains) and the beginning of a path. Where no rule of the list
fits, rules mined with Spark's FP-growth decide: combinations of URL parts that nearly always come
with one verdict among the labelled URLs. They are found through an index from part to rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.8
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class ListRule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_LIST = (
    ListRule(ALLOW, "com", "/"), ListRule(BLOCK, "example.com", "/en/"), ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"), ListRule(BLOCK, "net", "/fr/"))


@dataclass(frozen=True)
class MinedRule:
    """Fits a URL that has one part at least of every set; parts of one set always came together."""

    parts: frozenset[frozenset[str]]
    verdict: str
    confidence: float


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def match_list(host: Column, path: Column, rules: tuple[ListRule, ...] = DEFAULT_LIST) -> Column:
    """Struct ``(length, rule, verdict)`` of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def url_parts(host: Column, path: Column) -> Column:
    """Distinct parts of a URL: the last label of the host, its other words, and the folders of the path."""
    words = F.array_remove(F.split(F.regexp_replace(host, r"\.?[^.]*\z", ""), r"[.-]"), "")
    folders = F.filter(F.split(F.lower(path), "/"), lambda x: (x != "") & ~x.rlike(r"\d"))
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit("end "), F.substring_index(host, ".", -1))),
        F.transform(words, lambda w: F.concat(F.lit("host "), w)),
        F.transform(folders, lambda w: F.concat(F.lit("path "), w))))


def _frequent_parts(labelled: DataFrame, least: int) -> list:
    """``(together, verdicts, confidence)``: frequent parts, those with the very same URLs as one row.

    Two parts have the same URLs if these are as many and their hashes add up to the same. A URL has few
    parts, so few of them can be in a fixed share of all URLs.
    """
    row = [F.xxhash64("parts", F.lit(k)).cast("decimal(38,0)") for k in (1, 2)]
    each = labelled.select(F.explode(F.array_distinct("parts")).alias("part"), "verdict", row[0].alias("a"), row[1].alias("b"))
    one = each.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("a").alias("a"), F.sum("b").alias("b"),
                                   F.min("verdict").alias("first"), F.max("verdict").alias("last")).filter(F.col("n") >= least)
    return one.groupBy("n", "a", "b").agg(F.sort_array(F.collect_list("part")).alias("together"),
                                          F.min("first").alias("first"), F.max("last").alias("last")).collect()


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> list[MinedRule]:
    """Rules from ``(parts, verdict)``, mined from all rows.

    Kept are combinations of parts that occur in a share ``support`` of the URLs and come with one
    verdict at ``confidence``, unless fewer of their parts say the same as surely. What cannot add
    such a rule is left out before mining, since FP-growth lists every combination: a part that alone
    settles the verdict, and all but one of the parts that always come together.
    """
    rows = labelled.count()
    if not rows:
        return []
    groups = _frequent_parts(labelled, -int(-support * rows // 1))
    kept = [MinedRule(frozenset([frozenset(g.together)]), g.first, 1.0) for g in groups if g.first == g.last]
    open_groups = {g.together[0]: frozenset(g.together) for g in groups if g.first != g.last}
    names = F.lit(list(open_groups)) if open_groups else F.array().cast("array<string>")
    items = labelled.select(F.array_append(F.array_intersect("parts", names), F.concat(F.lit("= "), F.col("verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    pure = found.filter(F.get("consequent", F.lit(0)).startswith("= ")).select(
        "antecedent", F.get("consequent", F.lit(0)).alias("verdict"), "confidence").collect()
    for r in sorted(pure, key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        rule = MinedRule(frozenset(open_groups[part] for part in r.antecedent), r.verdict[2:], r.confidence)
        if not any(k.parts < rule.parts and k.verdict == rule.verdict and k.confidence >= rule.confidence for k in kept):
            kept.append(rule)
    return kept


def mined_verdict(parts: Column, rules: list[MinedRule]) -> Column:
    """Verdict of the surest mined rule that fits a URL; ``allow`` where none does."""
    index = defaultdict(list)
    for k, rule in enumerate(rules):
        for place, together in enumerate(rule.parts):
            for part in together:
                index[part].append((k, place))

    def judge(found: list[str]) -> str:
        hits = Counter(k for k, _ in {hit for part in found for hit in index.get(part, ())})
        full = [rules[k] for k, n in hits.items() if n == len(rules[k].parts)]
        best = max(full, key=lambda r: (r.confidence, len(r.parts), r.verdict), default=None)
        return best.verdict if best else ALLOW

    @F.arrow_udf("string")
    def verdict(column: pa.Array) -> pa.Array:
        return pa.array([judge(found or []) for found in column.to_pylist()], pa.string())

    return verdict(parts)


def judge_urls(pages: DataFrame, rules: tuple[ListRule, ...] = DEFAULT_LIST) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The list decides where one of its rules fits; the URLs it decides are the labels from which the
    rules for the others are mined. Null URLs have no parts and are allowed; repeated rows get the
    same verdict; other columns are ignored; an empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", match_list(F.col("host"), F.col("path"), rules).alias("hit"), url_parts(F.col("host"), F.col("path")).alias("parts"))
    mined = mine_rules(split.filter("hit is not null").select("parts", "hit.verdict"))
    return split.select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                        F.coalesce("hit.verdict", mined_verdict(F.col("parts"), mined)).alias("verdict"))
