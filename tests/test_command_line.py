import os

import pytest

from tessera.__main__ import print_rows
from tessera.operators.extract import quarantine_bad_lines
from tessera.operators.incremental import detection_store
from tessera.streaming.queries import run_until_caught_up, stream_table


def test_every_hit_is_printed(spark, capsys):
    print_rows(spark.range(50).selectExpr("concat('clip', id) as document_id"))
    assert capsys.readouterr().out.split() == ["document_id", *(f"clip{k}" for k in range(50))]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_folders_of_part_files(spark, scratch, files):
    spark.range(30).repartition(files).write.parquet(f"{scratch}/numbers.parquet")
    query = stream_table(spark, scratch, "numbers").writeStream.format("memory").queryName(f"numbers{files}")
    run_until_caught_up([query.option("checkpointLocation", f"{scratch}/progress").start()])
    assert spark.table(f"numbers{files}").count() == 30


def test_only_a_missing_store_counts_as_empty(spark, scratch):
    assert detection_store(spark, scratch).read("postings").count() == 0
    os.makedirs(f"{scratch}/commits/number=1/name=x")
    with open(f"{scratch}/commits/number=1/name=x/part", "w") as file:
        file.write("not Parquet")
    with pytest.raises(Exception):
        detection_store(spark, scratch).read("postings").count()


def test_text_after_a_value_disqualifies_it(spark):
    lines = ['{"types":{"1":{"type":"a"}}},"x":{}', '42,"x":1', '{"types":{}}', "42"]
    rows = quarantine_bad_lines(spark.createDataFrame([(x,) for x in lines], "line string"), keep=()).collect()
    assert [(r.line, r.reason) for r in rows] == [(lines[0], "malformed"), (lines[1], "malformed"), ("42", "wrong_shape")]
