"""CSV files keep every value, replace each other, and are read by column name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from podium import schemas
from podium.sources import files

TEXTS = ["", None, "None", "NA", " padded ", 'say "hi", then', "two\nlines", "cr\r\nlf\r", "é\\n", '"', ",", "a\\", '\\"', "#x", "\ttab\t"]


def test_texts_come_back_as_written(spark, tmp_path):
    rows = [(i, text, i / 3) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "n long, text string, share double")
    files.csv_sink(df, str(tmp_path / "out"))
    assert sorted(map(tuple, files.csv_read_back(spark, str(tmp_path / "out"), df.schema).collect())) == rows


def test_files_take_a_fraction_of_their_text(spark, tmp_path):
    files.csv_sink(spark.range(20_000).selectExpr("id", "'Athletics' AS sport").coalesce(1), str(tmp_path / "out"))
    text = sum(len(f"{i},Athletics\n") for i in range(20_000))
    assert sum(f.stat().st_size for f in (tmp_path / "out").glob("part-*")) < text / 3


def test_a_new_output_replaces_the_old_one(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    of = lambda n: spark.range(n).toDF("n")
    for n in (5, 3):
        files.replace_csv(of(n), path)
        assert spark.read.option("header", True).csv(path).count() == n
    moved = [f for f in os.listdir(tmp_path) if f.startswith("out.replaced-")]
    assert len(moved) == 1 and spark.read.option("header", True).csv(str(tmp_path / moved[0])).count() == 5

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(files, "csv_sink", stopped)
    with pytest.raises(InterruptedError):
        files.replace_csv(of(9), path)
    assert spark.read.option("header", True).csv(path).count() == 3


def test_an_interrupted_replacement_is_finished(spark, tmp_path):
    path = str(tmp_path / "out")
    count = lambda: spark.read.option("header", True).csv(path).count()
    for n in (5, 3):
        files.replace_csv(spark.range(n).toDF("n"), path)
    files.finish_replacing(spark, path)
    assert count() == 3
    # As a run leaves it that stops between its two moves.
    os.rename(path, f"{path}.replaced-v9")
    files.csv_sink(spark.range(7).toDF("n"), f"{path}.new-v9")
    files.finish_replacing(spark, path)
    assert count() == 7
    # Without a whole new output there is nothing to finish.
    os.rename(path, f"{path}.replaced-w1")
    os.mkdir(f"{path}.new-w1")
    files.finish_replacing(spark, path)
    assert not os.path.exists(path)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_columns_are_found_by_name(spark, tmp_path, end):
    text = end.join(["region,extra,notes,NOC", "Norland,1,,NOR", '"A, B",2,NA,ABC', ""])
    (tmp_path / "regions.csv").write_bytes(b"\xef\xbb\xbf" + text.encode())
    got = files.csv_scan(spark, str(tmp_path / "regions.csv"), schemas.NOC_REGIONS)
    assert got.schema == schemas.NOC_REGIONS
    assert sorted(map(tuple, got.collect())) == [("ABC", "A, B", None), ("NOR", "Norland", None)]


def test_missing_values_depend_on_the_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text("name,share\nNaN,NaN\nnan,nan\nNA,NA\n,\nx,1.5\n")
    got = files.csv_scan(spark, str(tmp_path / "in.csv"), T.StructType.fromDDL("name string, share double"))
    assert list(map(tuple, got.collect())) == [("NaN", None), (None, None), (None, None), (None, None), ("x", 1.5)]


def test_values_that_do_not_fit(spark, tmp_path):
    header = "Year,Host_country,Host_city,Country_Name,Country_Code,Gold,Silver,Bronze\n"
    (tmp_path / "good.csv").write_text(header + "2016.0,a,b,c,d,5.0,,3\n")
    got = files.csv_scan(spark, str(tmp_path / "good.csv"), schemas.MEDALS).first()
    assert (got.Year, got.Gold, got.Silver, got.Bronze) == (2016, 5, None, 3)
    (tmp_path / "bad.csv").write_text(header + "2016.5,a,b,c,d,5,4,3\n")
    with pytest.raises(Exception, match="Year is not a int: 2016.5"):
        files.csv_scan(spark, str(tmp_path / "bad.csv"), schemas.MEDALS).collect()
    (tmp_path / "short.csv").write_text("Year,Gold\n2016,1\n")
    with pytest.raises(ValueError, match="Host_country"):
        files.csv_scan(spark, str(tmp_path / "short.csv"), schemas.MEDALS)
