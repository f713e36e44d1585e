from pyspark.sql import functions as F

from quarry.plans import identifiers as idf
from quarry.sources.files import read_lines, write_lines


def test_lines_round_trip_and_file_cap(spark, tmp_path):
    df = spark.range(2500).select(F.format_string("%09d", "id").alias("v"))
    out = str(tmp_path / "lines")
    write_lines(df, "v", out, rows_per_file=1000)
    back = read_lines(spark, out)
    assert sorted(r.value for r in back.collect()) == [f"{i:09d}" for i in range(2500)]
    per_file = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 1000


def test_invalid_tin_listing_order(spark):
    df = idf.all_invalid_tins(spark)
    firsts = df.limit(3).collect()
    assert [r.tin for r in firsts] == ["000000000", "000000001", "000000002"]
    assert idf.invalid_eins(spark).where("position = 0").first().tin == "00-0000000"


def test_writes_never_replace_output(spark, tmp_path):
    import os

    import pytest

    from quarry.sources.files import write_csv
    df = spark.range(3)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    with pytest.raises(FileExistsError):
        write_csv(df, out)
    # A folder a stopped run left behind (no committed files) is completed.
    stopped = tmp_path / "stopped"
    os.makedirs(stopped / "_temporary")
    write_csv(df, str(stopped))
    assert spark.read.csv(str(stopped), header=True).count() == 3
