"""Row positions over several files."""

from pyspark.sql import functions as F

from layerwise.sources.raw import with_row_position


def test_positions_follow_file_then_row_order(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(0, 300).repartitionByRange(3, "id").sortWithinPartitions("id").write.parquet(path)
    positioned = with_row_position(spark.read.parquet(path))
    got = {r.id: r.row_position for r in positioned.collect()}
    assert got == {i: i for i in range(300)}
    assert positioned.filter(F.col("row_position") < 150).count() == 150
