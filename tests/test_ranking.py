"""Global numbering against a brute-force sort in Python."""

import random

from pyspark.sql import functions as F

from marginkit.plans.ranking import rank_globally, rank_in_groups
from marginkit.plans.sizing import MAX_ROWS_SETTING


def test_rank_matches_python_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(-50, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    got = rank_globally(df, [F.col("v").desc(), F.col("k").asc(), F.col("id").asc()]).collect()
    key = lambda r: (-r[1], (0, "") if r[0] is None else (1, r[0]), r[2])
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert sorted(r.row_rank for r in got) == list(range(1, 501))
    assert {r.id: r.row_rank for r in got} == expected


def test_rank_of_empty_frame(spark):
    df = spark.createDataFrame([], "v int")
    assert rank_globally(df, [F.col("v").asc()]).count() == 0


def test_block_of_equal_keys_is_numbered_consecutively(spark):
    rows = [("hot", 1)] * 3000 + [("a", 0), ("z", 2)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = rank_globally(df, [F.col("v").asc(), F.col("k").asc()])
    ranks = sorted(r.row_rank for r in got.where("k = 'hot'").collect())
    assert ranks == list(range(2, 3002))
    assert [r.k for r in got.where("row_rank IN (1, 3002)").orderBy("row_rank").collect()] == ["a", "z"]


def test_ranks_and_running_sums_within_large_groups(spark):
    rows = [(g, i * 7919 % 1000, i) for g, n in (("a", 900), ("b", 3), ("c", 60)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    whole = sorted(map(tuple, rank_in_groups(df, ["g"], order, running={"so_far": "v"}).collect()))
    spark.conf.set(MAX_ROWS_SETTING, "10")
    try:
        parts = rank_in_groups(df, ["g"], order, running={"so_far": "v"})
        assert sorted(map(tuple, parts.collect())) == whole
    finally:
        spark.conf.unset(MAX_ROWS_SETTING)
    expected = []
    for g in "abc":
        total = 0
        for rank, (v, i) in enumerate(sorted(((v, i) for h, v, i in rows if h == g), key=lambda r: (-r[0], r[1])), 1):
            total += v
            expected.append((g, v, i, rank, total))
    assert whole == sorted(expected)
