from pyspark.sql import functions as F

from shelfscope.operators.ranking import ordered_number


def test_numbers_match_a_sort_with_a_hot_group(spark):
    # One group holds a third of all rows and many equal order values.
    rows = [(("hot" if i % 3 == 0 else f"g{i % 7}"), (i * 37) % 11, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, v long, id long")
    got = {r["id"]: (r["n"], r["total"]) for r in
           ordered_number(df, ["grp"], ["v", "id"], "n", total="total", partitions=13).collect()}
    expected = {}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((v, i))
    for g, items in by_group.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            expected[i] = (pos, len(items))
    assert got == expected


def test_descending_order_and_no_group(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(50)], "id long, x double")
    got = ordered_number(df, [], [F.col("x").desc(), "id"], "n", partitions=5).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 51))
    assert [r["x"] for r in got] == sorted((float(i % 4) for i in range(50)), reverse=True)
