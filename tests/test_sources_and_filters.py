"""File sources and row filters on small hand-built inputs with odd values."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType
from courtside.sources import files


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


ODD_TEXTS = ["plain", " spaced ", "", None, "NA", 'say "no"', '"', "a,b", "a\tb", "two\nlines", "two\r\nlines", "é漢", "\\", "a\\", "#x", "'"]


@pytest.mark.parametrize("delimiter", [",", "\t", ";"])
@pytest.mark.parametrize("files_per_table", [1, 3])
def test_delimited_text_comes_back_as_typed_tables(spark, delimiter, files_per_table):
    folder = tempfile.mkdtemp(prefix="run-")
    moment = datetime.datetime(2020, 2, 29, 23, 59, 59, 123456)
    # Made-up rows, some of them twice.
    rows = [(t, None if i % 3 else i, 1 << 40, i / 7, moment, ODD_TEXTS[-1 - i]) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows + rows[:4], "name string, n int, big bigint, share double, at timestamp, other string")
    path = files.write_delimited(table.repartition(files_per_table), os.path.join(folder, "text"), delimiter)
    # The columns in another order than in the files, and one of them left out.
    wanted = StructType([table.schema[c] for c in ("other", "at", "name", "n", "share")])
    for _ in range(2):
        report = files.import_delimited(spark, {"t": path}, {"t": wanted}, os.path.join(folder, "tables"), delimiter)
        stored = spark.read.parquet(os.path.join(folder, "tables", "t.parquet"))
        expected = table.select(*wanted.names).replace("", None, subset=["name", "other"])
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
    found = {r["column_name"]: tuple(r)[2:] for r in report.collect()}
    assert found["at"] == ("timestamp", 20, 0) and found["n"] == ("int", 20, 12)
    assert found["name"] == ("string", 20, 4)


def test_a_file_with_another_header_stops_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(folder, "1.csv", "a,b\n1,2\n")
    _write(folder, "2.csv", "b,a\n3,4\n")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_delimited(spark, folder, schema=StructType([StructField("a", IntegerType())])).collect()


def test_types_are_guessed_without_a_schema(spark):
    path = _write(tempfile.mkdtemp(prefix="run-"), "m.csv", 'name,size\n"Paris, Indoor",32\nRome,\n')
    assert [tuple(r) for r in files.read_delimited(spark, path).collect()] == [("Paris, Indoor", 32), ("Rome", None)]


def test_missing_fields_can_be_marked(spark):
    df = spark.createDataFrame([("Hard", 1), ("", 2), (None, 3), (" ", 4)], "surface string, n int")
    out = files.write_delimited(df.coalesce(1), os.path.join(tempfile.mkdtemp(prefix="run-"), "tsv"), "\t", missing="NA")
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == sorted(["surface\tn", "Hard\t1", "NA\t2", "NA\t3", " \t4"])


MATCH_SCHEMA = (
    "tourney_date int, winner_name string, winner_id long, loser_id long, winner_rank int, loser_rank int, "
    "w_svpt int, l_svpt int, w_1stIn int, l_1stIn int, w_bpFaced int, l_bpFaced int, surface string"
)


def _matches(spark):
    # Made-up matches with missing, junk and boundary values.
    rows = [
        (20160101, "A B", 1, 2, 50, 10, 60, 55, 40, 30, 3, 2, "Hard"),
        (20151231, "NA", 3, 4, 5, 90, 70, 60, 70, 30, 0, 4, "Clay"),
        (None, "185", 5, None, 100, 79, 50, 50, 30, 30, 1, 1, " "),
        (20200301, "U", 6, 7, None, 3, 0, 40, 0, 20, 2, 2, None),
        (20200302, "", 8, 9, 31, 10, 45, 44, 44, 20, 5, 6, ""),
        (20200303, "C D", 10, 11, 120, 99, 80, 80, 50, 50, 2, 0, "Grass"),
    ]
    return spark.createDataFrame(rows, MATCH_SCHEMA)


def _ids(df):
    return sorted(r.winner_id for r in df.select("winner_id").collect())


def test_lazy_feed_views_equal_the_written_parse(spark, data_root):
    from courtside.sources import feed
    from courtside.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_root, "odd"), "match_lines")
    rows, quarantine = feed.parse_feed(spark, lines, os.path.join(tempfile.mkdtemp(prefix="run-"), "parsed"))
    split = feed.split_lines(lines)

    def keyed(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))

    assert keyed(feed.feed_rows(split)) == keyed(rows)
    assert keyed(feed.feed_quarantine(split)) == keyed(quarantine.select("file_name", "line_no", "line", "reason"))
