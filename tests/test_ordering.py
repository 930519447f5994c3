"""Dense global ordering without a single-partition window."""

import random
from pathlib import Path

from pyspark.sql import functions as F

from inciforge.operators.ordering import assign_order


def test_positions_are_dense_and_follow_the_order(spark):
    rnd = random.Random(5)
    # made-up keys: nulls, repeated files, several partitions
    data = [(rnd.choice([None, "a", "b", "c"]), i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(data, "f string, n long, v double").repartition(7)
    for parts in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = assign_order(df, ["f", F.col("n").desc()], name="o").collect()
        order = sorted(data, key=lambda r: (r[0] is not None, r[0] or "", -r[1]))
        assert sorted(r["o"] for r in got) == list(range(1, len(data) + 1))
        by_pos = {r["o"]: (r["f"], r["n"]) for r in got}
        assert [by_pos[i + 1] for i in range(len(data))] == [(r[0], r[1]) for r in order]
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_input_and_start(spark):
    empty = spark.createDataFrame([], "k long")
    assert assign_order(empty, ["k"]).count() == 0
    got = [r["ord"] for r in assign_order(spark.range(5).withColumnRenamed("id", "k"), ["k"], start=0).collect()]
    assert sorted(got) == [0, 1, 2, 3, 4]


def test_wide_rows_take_less_disk_than_their_text(spark, scratch):
    before = spark.conf.get("inciforge.output.dir")
    checkpoints = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def used():
        return sum(f.stat().st_size for folder in (checkpoints, Path(scratch)) for f in folder.rglob("*") if f.is_file())

    spark.conf.set("inciforge.output.dir", scratch)
    try:
        start = used()
        text = F.concat(*(F.sha2(F.concat_ws(" ", F.col("id") % 50, F.lit(i)), 256) for i in range(16)))
        rows = spark.range(2000).select("id", text.alias("text"))
        assert assign_order(rows, ["id"]).where("ord <> id + 1").count() == 0
        assert used() - start < 2000 * 1024 / 2
    finally:
        spark.conf.set("inciforge.output.dir", before)


def test_only_the_ordered_rows_stay_on_disk(spark, scratch):
    before = spark.conf.get("inciforge.output.dir")
    spark.conf.set("inciforge.output.dir", scratch)
    try:
        ordered = assign_order(spark.range(100), ["id"], path=f"{scratch}/ordered")
        assert [p.name for p in Path(scratch).rglob("_SUCCESS")] == ["_SUCCESS"]
        assert ordered.where("ord = id + 1").count() == 100
    finally:
        spark.conf.set("inciforge.output.dir", before)
