"""URL rules tested with a cascade of Bloom filters over all keys that occur.

The first filter holds the listed keys, the next the keys of the corpus that the first wrongly
accepts, the next the listed keys that the second wrongly accepts, and so on until nothing is
left. Every key of the corpus was asked while building, so the answers for it are exact, and
pages are judged where they are read, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def probes(key: Column, level: int, count: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(bits)) for k in range(count)]


def bloom(keys: DataFrame, level: int, against: int) -> tuple[Callable[[Column], Column], int]:
    """A filter that accepts all `keys` and, of `against` other keys, about as many as it holds."""
    n = keys.count()
    count = max(1, math.ceil(math.log2(max(2, against / max(1, n)))))
    words = math.ceil(max(64, 1.45 * n * count) / 64)
    places = keys.select(F.explode(F.array(*probes(F.col("key"), level, count, 64 * words))).alias("place"))
    word = places.groupBy(F.expr("place div 64").alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    dense = keys.sparkSession.range(words).join(word, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    row = materialize(dense.agg(F.sort_array(F.collect_list("word")).getField("bits").alias("words")))

    def accepts(key: Column) -> Column:
        held = row.scalar()
        hit = lambda place: F.getbit(F.get(held, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
        out = F.lit(True)
        for place in probes(key, level, count, 64 * words):
            out = out & hit(place)
        return out

    return accepts, n


@dataclass
class Cascade:
    """Exact membership for every key of the corpus it was built over."""

    levels: list[Callable[[Column], Column]]

    @classmethod
    def build(cls, listed: DataFrame, corpus: DataFrame) -> Cascade:
        """`listed` and `corpus` have one column, key. Size: a few bits for each listed key, times
        the logarithm of how many more keys the corpus has."""
        inside = materialize(listed.select("key").where("key is not null").distinct())
        keys = corpus.select("key").where("key is not null")
        outside, others = keys, keys.agg(F.approx_count_distinct("key")).first()[0]
        levels: list[Callable[[Column], Column]] = []
        while True:
            accepts, held = bloom(inside, len(levels), others)
            if not held:
                return cls(levels)
            levels.append(accepts)
            wrong = outside.where(accepts(F.col("key"))).distinct()
            if len(levels) == 1:
                wrong = wrong.join(inside, "key", "left_anti")
            inside, outside, others = materialize(wrong), inside, held

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: the first filter that turns it away decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge every page's URL by rules of (verdict, host, path).

    A rule fits its host and all its subdomains where the path starts with the rule's path; the
    longest fitting rule wins, and `default` holds where none fits. Returns page_id, host, path,
    rule (host and path of the rule, or null) and verdict. Null URLs and those without `://` have
    an empty host and path. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    # keys of a URL that a rule could equal: so many last labels of the host, so much of the path
    shapes = sorted({(h.count(".") + 1, len(p)) for _, h, p in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    spark = pages.sparkSession
    fitting = []
    for verdict in sorted({v for v, _, _ in rules}):
        listed = spark.range(1).select(F.explode(F.array(*(F.lit(h + p) for v, h, p in rules if v == verdict))).alias("key"))
        cascade = Cascade.build(listed, parts.select(F.explode(F.array(*keys)).alias("key")))
        fitting += [F.when(cascade.holds(key), F.struct(F.length(key).alias("size"), key.alias("rule"), F.lit(verdict).alias("verdict"))) for key in keys]
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return parts.withColumn("best", best).select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
