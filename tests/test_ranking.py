import random

from pyspark.sql import functions as F

from marquee.operators.ranking import page, rank_within, top_k, top_n


def test_rank_within_matches_sequential_numbering_with_a_hot_group(spark):
    rnd = random.Random(7)
    # made-up rows: one group holds about a third of them, another has no name, keys collide
    rows = [(0 if i % 3 == 0 else rnd.randrange(1, 40) if i % 11 else None, rnd.randrange(0, 50) if i % 7 else None, i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, t long, id long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        ranked = rank_within(df, [F.col("t").desc_nulls_first(), F.col("id").asc()], by=["g"])
        got = {(r.g, r.id): r.position for r in ranked.collect()}
        spread = ranked.where("g = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g),
                         key=lambda r: (0 if r[1] is None else 1, -(r[1] or 0), r[2]))
        for i, r in enumerate(members, 1):
            want[(g, r[2])] = i
    assert got == want
    assert spread > 1


def test_rank_within_global(spark):
    df = spark.range(0, 1000, 3).repartition(5)
    got = [(r.id, r.position) for r in rank_within(df, [F.col("id").asc()]).collect()]
    assert sorted(got) == [(v, i + 1) for i, v in enumerate(range(0, 1000, 3))]


def test_top_n_and_top_k_and_page(spark):
    rows = [(u, m, float(m % 4)) for u in range(5) for m in range(12)]
    df = spark.createDataFrame(rows, "u long, m long, s double")
    best = top_n(df, ["u"], [F.col("s").desc(), F.col("m").asc()], 3)
    assert sorted((r.u, r.rank, r.m) for r in best.collect() if r.u == 0) == [(0, 1, 3), (0, 2, 7), (0, 3, 11)]
    k = top_k(df.where("u = 0"), [F.col("s").desc(), F.col("m").asc()], 2)
    assert [(r.rank, r.m) for r in k.orderBy("rank").collect()] == [(1, 3), (2, 7)]
    p = page(df.where("u = 1"), [F.col("m").asc()], limit=4, offset=10)
    assert [(r.position, r.m) for r in p.orderBy("position").collect()] == [(11, 10), (12, 11)]
