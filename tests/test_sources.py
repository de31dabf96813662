"""CSV and extract sources on files the tests write themselves."""

import os
import tempfile

import pytest

from ledgerloom.sources import SourceConfig, extract
from ledgerloom.sources.jdbc import JdbcSource


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="ledgerloom-csv-")
    # Made-up rows for the test, with the quoting and dirt of real daily files.
    write(f"{root}/day/part-00000.csv", 'a,b,c\n1,"x, y",3\n4,5,6\n')
    write(f"{root}/day/part-00001.csv", 'a,b,c\n7,"say ""hi""",9\n\n10,11\n12,13,14,EXTRA\n')
    write(f"{root}/day/notes.csv", "note,team\nignore me,ops\n")
    return root


def test_extract_picks_reader_by_word(spark, landing):
    df = extract(spark, "day", "CSV", SourceConfig(csv_root=landing))
    assert df.count() == 5
    spark.createDataFrame([(1,)], "k int").createOrReplaceTempView("some_db_table")
    assert extract(spark, "some_db_table", "Db", SourceConfig()).count() == 1
    with pytest.raises(ValueError, match="unknown source format"):
        extract(spark, "day", "xlsx", SourceConfig(csv_root=landing))
    with pytest.raises(ValueError):
        extract(spark, "day", "csv", SourceConfig())


def test_jdbc_settings_come_from_configuration(spark, monkeypatch):
    # Made-up connection settings for the test; nothing connects to them.
    monkeypatch.setenv("SRCDB_URL", "jdbc:postgresql://db.example/src")
    monkeypatch.setenv("SRCDB_USER", "reader")
    source = JdbcSource.from_env("SRCDB")
    assert source.reader_options() == {"url": "jdbc:postgresql://db.example/src", "user": "reader"}
    spark.conf.set("srcdb.url", "jdbc:derby:memory:x")
    assert JdbcSource.from_conf(spark, "srcdb").url == "jdbc:derby:memory:x"
    monkeypatch.delenv("SRCDB_URL")
    with pytest.raises(ValueError):
        JdbcSource.from_env("SRCDB")
