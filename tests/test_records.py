"""Golden tests of the record rules on small, hand-written lines (made up for the tests)."""

from __future__ import annotations

import math


from tessera.operators import extract, index, search, stats

GOLDEN = [
    '{"meta":{"types":{},"Person":2,"cam_b":{},"cam_a":{}},"types":{"1":{"type":"person","confidence":0.75},'
    '"2":{"type":"person","confidence":0.25},"3":{"type":"vehicle","confidence":0.5}}}',
    '{"meta":{"cam_a":{}},"types":{"1":{"type":"person","confidence":1.0},"2":{"type":"door","confidence":"0.5"}}}',
    '{"meta":{"cam_a":{}},"types":{"1":{"type":"vehicle","confidence":0.25}}}',
    '{"meta":{"OTHER":1,"vehicle":1},"types":{"1":{"type":"dumpster"}}}',
    '{"meta":{"Types":1},"types":{"1":{"type":"Person","confidence":0.5},"2":{"type":"","confidence":1.0},"3":{"confidence":1.0}}}',
    '{"meta":{"cam_10":{}},"types":{"1":{"type":"person","confidence":0.5}}}',
    '{"meta":{"cam_empty":{}},"types":{}}',
    "",
    '{"meta":{"cam_x":',
]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.jsonl", i + 1, None, line) for i, line in enumerate(lines)],
        "source_file string, line_no long, arrived_at timestamp_ntz, line string",
    )


def test_golden_index(spark):
    dets = extract.extract_detections(lines_df(spark, GOLDEN))
    got = {r.object_type: r.documents for r in index.build_index(index.build_postings(dets)).collect()}
    assert got == {
        "Person": "Types",
        "door": "cam_a",
        "dumpster": "unknown",
        "person": "cam_10,cam_a,cam_b",
        "vehicle": "cam_a,cam_b",
    }
    report = stats.index_build_report(lines_df(spark, GOLDEN)).collect()[0]
    assert tuple(report) == (9, 7, 5, 9, 5)


def test_golden_statistics(spark):
    dets = extract.extract_detections(lines_df(spark, GOLDEN))
    at_half = {r.object_type: tuple(r)[1:] for r in index.build_index_with_stats(dets, 0.5).collect()}
    assert at_half == {
        "Person": ("Types", 0.5, 1),
        "door": ("cam_a", 0.5, 1),
        "person": ("cam_10,cam_a,cam_b", 0.75, 3),
        "vehicle": ("cam_b", 0.5, 1),
    }
    plain = {r.object_type: (r.total_instances, r.avg_confidence) for r in index.build_index_with_stats(dets).collect()}
    assert plain["person"] == (4, 0.625) and plain["dumpster"] == (1, 0.0)
    order = [r.object_type for r in stats.type_distribution(dets).collect()]
    assert order == ["person", "vehicle", "Person", "door", "dumpster"]
    freq = [r.object_type for r in stats.document_frequency(index.build_postings(dets)).collect()]
    assert freq == ["person", "vehicle", "Person", "door", "dumpster"]


# Awkward records, one per line, with the expected (object_type, document_id) pairs.
AWKWARD = [
    ("{}", []),
    ("{'types':{'1':{'type':'a'}}}", []),
    ('{"types":{"1":{"type":"a"}}} junk', []),
    ('{"types":{"1":{"type":"a"}}}{}', []),
    ('{"types":{"1":{"type":"a"}}},"x":1', []),
    ('{"Types":{"1":{"type":"a"}}}', []),
    ('{"types":{"1":{"type":"a"},"1":{"type":"b"}}}', [("b", "unknown")]),
    ('{"meta":{"":1},"types":{"1":{"type":"a"}}}', [("a", "")]),
    ('{"types":{"1":{"type":0},"2":{"type":0.0},"3":{"type":false},"4":{"type":[]},"5":{"type":null},"6":{"type":{}}}}', []),
    ('{"types":{"1":{"type":"0"},"2":{"type":" "},"3":{"type":7}}}', [("0", "unknown"), (" ", "unknown"), ("7", "unknown")]),
    ("42", []),
    ("null", []),
    ('[{"types":{"1":{"type":"a"}}}]', []),
    ('{"meta":[1],"types":{"1":{"type":"a"}}}', []),
    ('{"types":[1]}', []),
    ('{"types":{"1":5}}', []),
    ('{"meta":null,"types":{"1":null,"2":{"type":"a"}}}', [("a", "unknown")]),
    ('﻿{"types":{"1":{"type":"a"}}}', []),
    ('{"types":{"1":{"type":"a"}}},"x":{}', []),
    ('{"types":{"1":{"type":"a","confidence":NaN}}},"x":{}', []),
    ('{"types":{"1":{"type":"a"}}},"eol":{}}},"w":{"r":{}', []),
    ('{"types":{"1":{"type":"a","type":{"x":1,"x":2}}}}', [('{"x":1,"x":2}', "unknown")]),
    ('{"types":{"1":{"type":"a","type":null}}}', []),
    ('{"types":[1],"types":{"1":5,"1":{"type":"a"},"2":{"type":"b"}},"meta":7,"meta":{"z":1,"a":1}}', [("a", "z"), ("b", "z")]),
    ('{"types":{"1":{"type":"a"},"1":5}}', []),
    ('{"types":{"1":{"type":"a"}},"types":[]}', []),
    ('{"types":{"1":{"type":7.0},"2":{"type":{"b":"\\"s","a":[true,"x"]}},"3":{"type":"7"},"4":{"type":NaN},"5":{"type":-0.0}}}',
     [("7.0", "unknown"), ('{"b":"\\"s","a":[true,"x"]}', "unknown"), ("7", "unknown"), ("NaN", "unknown")]),
    ('{"types":{"1":{"type":"false"},"2":{"type":"[]"},"3":{"type":"null"},"4":{"type":true}}}',
     [("false", "unknown"), ("[]", "unknown"), ("null", "unknown"), ("true", "unknown")]),
    ('{"meta":{"stypes":1,"s":2},"types":{"s":{"type":"s"}}}', [("s", "stypes")]),
    ('{"meta":{"a\\"b\\\\":1},"types":{"1":{"type":"\\u0061"}}}', [("a", 'a"b\\')]),
    ('  {"meta":{"PERSON":1,"Other":1,"x":1},"types":{"1":{"type":"a"}}}\r', [("a", "x")]),
]


def test_awkward_records(spark):
    found = extract.extract_detections(lines_df(spark, [line for line, _ in AWKWARD])).collect()
    for n, (line, expected) in enumerate(AWKWARD, 1):
        assert sorted((r.object_type, r.document_id) for r in found if r.line_no == n) == sorted(expected), line


def test_confidence_text_of_any_script(spark):
    values = ['"１.５"', '"٣"', '"true"', '"NaN"', '" 1_0 "', "1e2", '"0x1"', "-Infinity", '"s1"', '{"a":1}']
    types = ",".join(f'"{k}":{{"type":"a","confidence":{v}}}' for k, v in enumerate(values))
    rows = extract.extract_detections(lines_df(spark, [f'{{"types":{{{types}}}}}'])).collect()
    found = {int(r.object_key): r.confidence for r in rows}
    assert math.isnan(found.pop(3))
    assert found == {0: 1.5, 1: 3.0, 2: None, 4: 10.0, 5: 100.0, 6: None, 7: -math.inf, 8: None, 9: None}


def test_confidence_coercion(spark):
    line = (
        '{"meta":{"d":1},"types":{"1":{"type":"a"},"2":{"type":"b","confidence":null},"3":{"type":"c","confidence":"0.5"},'
        '"4":{"type":"d","confidence":true},"5":{"type":"e","confidence":NaN},"6":{"type":"f","confidence":Infinity},'
        '"7":{"type":"g","confidence":-0.5},"8":{"type":"h","confidence":"high"},"9":{"type":"i","confidence":" 1e-1 "},'
        '"10":{"type":"j","confidence":[1]},"11":{"type":"k","confidence":false}}}'
    )
    got = {r.object_type: r.confidence for r in extract.extract_detections(lines_df(spark, [line])).collect()}
    assert got["a"] == 0.0 and got["b"] == 0.0 and got["c"] == 0.5 and got["d"] == 1.0
    assert math.isnan(got["e"]) and got["f"] == math.inf and got["g"] == -0.5
    assert got["h"] is None and got["i"] == 0.1 and got["j"] is None and got["k"] == 0.0
    kept = {r.object_type for r in extract.keep_confident(extract.extract_detections(lines_df(spark, [line])), 0.0).collect()}
    assert kept == {"a", "b", "c", "d", "f", "i", "k"}


def test_float32_mean(spark):
    line = '{"meta":{"d":1},"types":{"1":{"type":"a","confidence":0.7}}}'
    dets = extract.extract_detections(lines_df(spark, [line]))
    row = index.build_index_with_stats(dets, 0.7).collect()[0]
    assert row.total_instances == 1 and row.avg_confidence == 0.699999988079071


def test_quarantine_reasons(spark):
    lines = ["", "   ", "{'a':1}", '{"a":1} x', "﻿{}", "42", '{"meta":[1]}', '{"types":{"1":5}}', "{}", "null"]
    got = {r.line: r.reason for r in extract.quarantine_bad_lines(lines_df(spark, lines)).collect()}
    assert got == {
        "": "blank",
        "   ": "blank",
        "{'a':1}": "malformed",
        '{"a":1} x': "malformed",
        "﻿{}": "malformed",
        "42": "wrong_shape",
        '{"meta":[1]}': "wrong_shape",
        '{"types":{"1":5}}': "wrong_shape",
        "null": "wrong_shape",
    }


def test_searches_golden(spark):
    postings = index.build_postings(extract.extract_detections(lines_df(spark, GOLDEN)))
    docs = lambda df: sorted(r[0] for r in df.collect())
    assert docs(search.search_term(postings, "person")) == ["cam_10", "cam_a", "cam_b"]
    assert docs(search.search_term(postings, "ghost")) == []
    assert docs(search.search_all(postings, ["person", "vehicle"])) == ["cam_a", "cam_b"]
    assert docs(search.search_all(postings, ["person", "person"])) == ["cam_10", "cam_a", "cam_b"]
    assert docs(search.search_all(postings, [])) == []
    assert docs(search.search_any(postings, ["door", "dumpster", "ghost"])) == ["cam_a", "unknown"]
    assert docs(search.search_not(postings, ["person", "vehicle"], ["door"])) == ["cam_10", "cam_b"]
    assert docs(search.search_not(postings, [], ["person"])) == ["Types", "unknown"]
    assert docs(search.search_not(postings, [], [])) == ["Types", "cam_10", "cam_a", "cam_b", "unknown"]
    assert docs(search.search_not(postings, ["ghost"], [])) == []


def test_search_batch_equals_single_searches(spark):
    postings = index.build_postings(extract.extract_detections(lines_df(spark, GOLDEN)))
    queries = spark.createDataFrame(
        [
            (1, "term", ["person"], None),
            (2, "all", ["person", "vehicle"], None),
            (3, "all", [], None),
            (4, "any", ["door", "dumpster", "ghost"], []),
            (5, "not", ["person", "vehicle"], ["door"]),
            (6, "not", [], ["person"]),
            (7, "not", None, None),
            (8, "all", ["person", "ghost"], None),
            (9, "not", [], ["person", "person"]),
        ],
        "query_id long, op string, terms array<string>, exclude array<string>",
    )
    got = {}
    for r in search.search_batch(postings, queries).collect():
        got.setdefault(r.query_id, set()).add(r.document_id)
    assert got == {
        1: {"cam_10", "cam_a", "cam_b"},
        2: {"cam_a", "cam_b"},
        4: {"cam_a", "unknown"},
        5: {"cam_10", "cam_b"},
        6: {"Types", "unknown"},
        7: {"Types", "cam_10", "cam_a", "cam_b", "unknown"},
        9: {"Types", "unknown"},
    }
