"""Partitioned writes leave no setting behind."""

from pyspark.sql import functions as F

from tallyscope.sources.csv_files import period_folder, read_period_text, write_by_period


def test_periods_are_written_without_sorting_and_the_setting_returns(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(40, numPartitions=1).select((F.col("id") % 2).alias("period"), "id")
    write_by_period(rows, str(tmp_path / "out"))
    assert spark.conf.get(name) == before
    for part in (0, 1):
        [file] = (tmp_path / "out" / f"part_period={part}").glob("*.csv")
        assert file.read_text().splitlines() == ["period,id", *[f"{part},{k}" for k in range(part, 40, 2)]]


def test_compressed_periods_take_less_room_and_read_back_alike(spark, tmp_path):
    rows = spark.range(4000, numPartitions=1).select(F.lit(2000).alias("period"), "id", F.lit("same text").alias("text"))
    sizes, read = [], []
    for compression in ("none", "gzip"):
        out = tmp_path / compression
        write_by_period(rows, str(out), compression=compression)
        sizes.append(sum(file.stat().st_size for file in out.glob("*/part-*")))
        read.append(sorted(map(tuple, read_period_text(spark, period_folder(str(out), 2000)).collect())))
    assert read[0] == read[1] and len(read[0]) == 4000
    assert 2 * sizes[1] < sizes[0]
