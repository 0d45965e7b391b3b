"""Reading landed CSV files whose headers differ."""

from __future__ import annotations

import gzip

from cadastra.sources.bronze import csv_headers, read_csv_text


def test_headers_of_many_files_take_one_job(spark, tmp_path):
    # invented files: another order of columns, a byte-order mark, a line break in a name, odd file names, an empty file
    texts = {f"f{i} %20é.csv.gz": 'a,"b\nc"\n1,2\n' if i % 2 else '\ufeff"b\nc",a\n2,1\n' for i in range(20)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    group = "headers"
    spark.sparkContext.setJobGroup(group, "headers of landed files")
    headers = csv_headers(spark, str(tmp_path))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    rows = read_csv_text(spark, str(tmp_path), columns=["a", "b\nc"])
    planned = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) - jobs
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == 1 and planned <= 4
    assert {file.rsplit("/", 1)[1]: set(header) for file, header in headers.items()} == dict.fromkeys(texts, {"a", "b\nc"})
    assert [tuple(r) for r in rows.distinct().collect()] == [("1", "2")] and rows.count() == 20
    (tmp_path / "empty.csv").write_text("")
    assert sum(header == () for header in csv_headers(spark, str(tmp_path)).values()) == 1


def test_headers_come_from_the_start_of_split_files(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a;b\n" + "1;2\n" * 50_000)
    (tmp_path / "short.csv").write_text("b;a\n2;1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert sorted(csv_headers(spark, str(tmp_path), ";").values()) == [("a", "b"), ("b", "a")]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
