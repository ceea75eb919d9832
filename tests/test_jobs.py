"""The runnable build jobs on small landed JSON Lines files written by the test."""

from __future__ import annotations

import os

from tessera.__main__ import main
from tessera.plans import jobs
from tessera.sources.index_text import read_saved_index, write_index_stats_csv

# Made-up detection records spread over two landed files, with a bad line and a repeat.
LANDED = {
    "a.jsonl": [
        '{"meta":{"cam1":1},"types":{"1":{"type":"car","confidence":0.9},"2":{"type":"person","confidence":0.4}}}',
        "{broken",
    ],
    "b.jsonl": [
        '{"meta":{"cam2":1},"types":{"1":{"type":"car","confidence":0.6},"2":{"type":"door","confidence":-1}}}',
        '{"meta":{"cam1":1},"types":{"1":{"type":"car","confidence":0.9},"2":{"type":"person","confidence":0.4}}}',
    ],
}


def write_landing(folder):
    os.makedirs(folder)
    for name, lines in LANDED.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def test_plain_build_job(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "index")
    write_landing(landing)
    report = jobs.build_object_index_job(spark, landing, out, postings_path=os.path.join(scratch, "postings"))
    assert (report["total_lines"], report["parsed_lines"], report["total_types"], report["total_pairs"], report["unique_docs"]) == (4, 3, 3, 6, 2)
    assert report["type_distribution"][0] == ("car", 3)
    assert report["unexportable_postings"] == 0
    lines = sorted(l for f in os.listdir(out) if f.startswith("part-") for l in open(os.path.join(out, f)).read().splitlines())
    assert lines == ["car\tcam1,cam2", "door\tcam2", "person\tcam1"]
    back = {tuple(r) for r in read_saved_index(spark, out).collect()}
    assert back == {("car", "cam1"), ("car", "cam2"), ("door", "cam2"), ("person", "cam1")}
    # A rerun replaces the output with complete new output.
    jobs.build_object_index_job(spark, landing, out)
    assert {tuple(r) for r in read_saved_index(spark, out).collect()} == back


def test_statistics_build_job(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "index")
    write_landing(landing)
    jobs.build_object_index_with_stats_job(spark, landing, out, 0.5)
    csv = spark.read.option("header", "true").csv(out + "_with_stats")
    assert csv.columns == ["object_type", "documents", "avg_confidence", "total_instances"]
    got = {r.object_type: (r.documents, r.total_instances) for r in csv.collect()}
    assert got == {"car": ("cam1,cam2", "3")}
    assert {tuple(r) for r in read_saved_index(spark, out).collect()} == {("car", "cam1"), ("car", "cam2")}


def test_merge_saved_index_job(spark, scratch):
    landing, saved, out = os.path.join(scratch, "in"), os.path.join(scratch, "saved"), os.path.join(scratch, "merged")
    write_landing(landing)
    os.makedirs(saved)
    with open(os.path.join(saved, "part-00000"), "w") as f:
        f.write("car\tcam9\nbike\tcam3\n")
    jobs.merge_saved_index_job(spark, saved, landing, out)
    got = {tuple(r) for r in read_saved_index(spark, out).collect()}
    assert got == {("car", "cam1"), ("car", "cam2"), ("car", "cam9"), ("bike", "cam3"), ("door", "cam2"), ("person", "cam1")}


def test_bad_lines_are_set_aside_and_stored_postings_are_searched(spark, scratch, capsys):
    landing, postings = os.path.join(scratch, "in"), os.path.join(scratch, "postings")
    write_landing(landing)
    jobs.build_object_index_job(spark, landing, os.path.join(scratch, "index"), postings, quarantine_path=os.path.join(scratch, "bad"))
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert [(os.path.basename(r.source_file), r.line, r.reason) for r in bad] == [("a.jsonl", "{broken", "malformed")]
    for arguments, hits in ((["--search", "door"], ["cam2"]), (["--and", "car", "person"], ["cam1"]), (["--not", "-", "door"], ["cam1"]), (["--not", "car", "door"], ["cam1"])):
        main(["search", postings, "--stored", *arguments])
        assert capsys.readouterr().out.split() == ["document_id", *hits]


def test_word_index_job(spark, scratch):
    texts = [(2, "Red fox"), (10, "red-hen RED"), (10, "fox"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/articles")
    for _ in range(2):
        assert jobs.build_word_index_job(spark, f"{scratch}/articles", f"{scratch}/index")["word_postings"] == 5
        assert sorted(r.value for r in spark.read.text(f"{scratch}/index").collect()) == ["fox\t10,2", "hen\t10", "red\t10,2"]


def test_outer_white_space_of_a_type_survives_the_csv(spark, scratch):
    write_index_stats_csv(spark.createDataFrame([(" person ", "a b,c", 0.5, 2)], "object_type string, documents string, avg_confidence double, total_instances long"), f"{scratch}/csv")
    assert [r.object_type for r in spark.read.option("header", "true").csv(f"{scratch}/csv").collect()] == [" person "]
