"""The text index: loading saved lines, writing part files, and the round trip."""

from __future__ import annotations

import os

from tessera.operators import export
from tessera.sources import index_text


def test_load_rules(spark):
    text = "door\ta,b\n\nnotab\ncar\tx\textra\ndoor\tc,c\nempty\t\ngap\t\tz\nholes\ta,,b\n  sp\ta, b  \n"
    rows = [("part-0", i + 1, line) for i, line in enumerate(text.split("\n"))]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {}
    for r in index_text.load_saved_index(df).collect():
        got.setdefault(r.object_type, set()).add(r.document_id)
    assert got == {"car": {"x"}, "door": {"c"}, "holes": {"", "a", "b"}, "sp": {"a", " b"}}


def test_last_line_wins_across_files(spark):
    rows = [("part-1", 1, "t\tlate"), ("part-0", 5, "t\tearly"), ("part-0", 1, "u\tx"), ("part-2", 1, "u\t\textra")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    assert {tuple(r) for r in index_text.load_saved_index(df).collect()} == {("t", "late")}


def test_write_and_read_back_several_part_files(spark, scratch):
    pairs = [(f"type{i % 7}", f"doc{i}") for i in range(500)]
    postings = spark.createDataFrame(pairs, "object_type string, document_id string").repartition(5)
    from tessera.operators.index import build_index

    out = os.path.join(scratch, "index")
    index_text.write_index_tsv(build_index(postings).repartition(3), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) >= 2
    back = {tuple(r) for r in index_text.read_saved_index(spark, out).collect()}
    assert back == set(pairs)


def test_unexportable_postings_predict_the_round_trip(spark, scratch):
    # Made-up ids and types that the text format cannot carry.
    pairs = [
        ("ok", "a"),
        ("ok", "b "),
        ("ok", "c"),
        ("tail", "z "),
        ("comma", "a,b"),
        ("only_empty", ""),
        ("with_empty", ""),
        ("with_empty", "x"),
        (" lead", "q"),
        ("lead", "r"),
        ("tab\there", "s"),
    ]
    postings = spark.createDataFrame(pairs, "object_type string, document_id string")
    bad = {tuple(r) for r in export.unexportable_postings(postings).collect()}
    assert bad == {("tail", "z "), ("comma", "a,b"), ("only_empty", ""), (" lead", "q"), ("lead", "r"), ("tab\there", "s")}
    from tessera.operators.index import build_index

    out = os.path.join(scratch, "index")
    index_text.write_index_tsv(build_index(postings), out)
    back = {tuple(r) for r in index_text.read_saved_index(spark, out).collect()}
    assert set(pairs) - bad <= back
    # Which of two colliding types wins depends on line order, so only the others are certain.
    certain = bad - {(" lead", "q"), ("lead", "r")}
    assert not (certain & back)
