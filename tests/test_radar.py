from pyspark.sql import functions as F


def test_time_bin_edges(spark):
    df = spark.createDataFrame(
        [("2024-06-01 23:53:10",), ("2024-06-01 10:07:59",), ("2024-06-01 10:08:00",), ("2024-06-01 00:00:00",)],
        "t string").select(F.to_timestamp_ntz("t").alias("t"))
    from roadops.functions.times import nearest_time_bin
    got = [r[0] for r in df.select(nearest_time_bin("t")).collect()]
    assert got == ["00:00", "10:00", "10:15", "00:00"]
