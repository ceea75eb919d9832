"""Plan checks: one JSON parse per line, no Python in batch plans, pushdown to stored postings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators import export, extract, index, search, stats
from tessera.sources import postings_store

# The parse of every line. Others in the plan read lines again that don't fit the schema of a record.
PARSE = "from_json(StructField(w,MapType(StringType,StructType("
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines_df(spark):
    rows = [
        ("f", 1, '{"meta":{"a":1},"types":{"1":{"type":"car","confidence":0.9}}}'),
        ("f", 2, '{"meta":{"b":1},"types":{"1":{"type":"person"}}}'),
        ("f", 3, "junk"),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_single_parse_and_no_python(spark):
    dets = extract.extract_detections(lines_df(spark))
    plan = executed_plan(index.build_postings(dets))
    assert plan.count(PARSE) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    batch = search.search_batch(
        index.build_postings(dets),
        spark.createDataFrame([(1, "all", ["car", "person"], None)], "query_id long, op string, terms array<string>, exclude array<string>"),
    )
    assert not any(node in executed_plan(batch) for node in PYTHON_NODES)


def test_term_lookup_prunes_buckets_and_pushes_filters(spark, scratch):
    pairs = [(f"type{i % 13}", f"doc{i}") for i in range(300)]
    path = os.path.join(scratch, "postings")
    postings_store.write_postings(spark.createDataFrame(pairs, "object_type string, document_id string"), path, n_buckets=8)
    df = postings_store.postings_for_terms(spark, path, ["type3", "type5"], n_buckets=8)
    assert {tuple(r) for r in df.collect()} == {p for p in pairs if p[0] in ("type3", "type5")}
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "PushedFilters: [" in plan and "object_type" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    scanned = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scanned is not None


def final_plan(df) -> str:
    """The plan that adaptive execution ended with, after running the query."""
    df.collect()
    return executed_plan(df).split("== Initial Plan ==")[0]


def jobs_started(spark) -> int:
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))


def test_batch_search_starts_no_job_and_reads_postings_once(spark, scratch):
    lines_df(spark).write.parquet(os.path.join(scratch, "lines"))
    lines = spark.read.parquet(os.path.join(scratch, "lines"))
    queries = spark.createDataFrame(
        [(1, "all", ["car", "person"], None), (2, "term", ["car"], None), (3, "not", [], ["car"]), (4, "term", ["car"], None)],
        "query_id long, op string, terms array<string>, exclude array<string>",
    )
    before = jobs_started(spark)
    batch = search.search_batch(index.build_postings(extract.extract_detections(lines)), queries)
    assert jobs_started(spark) == before
    assert {tuple(r) for r in batch.collect()} == {(2, "a"), (3, "b"), (4, "a")}
    plan = final_plan(batch)
    assert plan.count(PARSE) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_matches_of_a_batch_are_neither_shuffled_nor_grouped(spark):
    queries = [
        (1, "any", ["car", "dog", "dog"], None), (2, "any", ["dog", "car"], None), (3, "all", ["bus", "car"], None), (4, "all", ["bus", "car", "dog"], None),
        (5, "not", ["bus", "car"], ["dog"]), (6, "not", None, ["dog"]), (7, "not", [], []), (8, "all", [], None), (9, "term", ["gone"], None),
    ]
    queries = spark.createDataFrame(queries, "query_id long, op string, terms array<string>, exclude array<string>")
    postings = spark.createDataFrame([("car", "a"), ("bus", "a"), ("car", "b"), ("dog", "b"), ("cat", "c")], "object_type string, document_id string")
    batch = search.search_batch(postings, queries)
    # The last of the two joins stands first in the plan, and nothing but projections before it.
    plan = executed_plan(batch)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and plan.index(joins[0]) < min(plan.index("Exchange"), plan.index("Aggregate"))
    found = sorted(tuple(r) for r in batch.collect())
    assert found == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (5, "a"), (6, "a"), (6, "c"), (7, "a"), (7, "b"), (7, "c")]


def test_queries_that_use_postings_twice_parse_once(spark, scratch):
    lines_df(spark).write.parquet(os.path.join(scratch, "lines"))
    lines = spark.read.parquet(os.path.join(scratch, "lines"))
    postings = index.build_postings(extract.extract_detections(lines))
    for df in (
        index.preview_index(postings),
        index.frequent_pairs(postings, 1),
        export.unexportable_postings(postings),
        stats.documents_without_detections(lines),
    ):
        assert final_plan(df).count(PARSE) == 1


def test_a_hot_type_fills_several_files(spark, scratch):
    path = os.path.join(scratch, "postings")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        hot = spark.range(200_000).selectExpr("'person' as object_type", "sha2(string(id), 256) as document_id")
        postings_store.write_postings(hot, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    (bucket,) = [d for d in os.listdir(path) if d.startswith("bucket=")]
    assert len([f for f in os.listdir(os.path.join(path, bucket)) if f.endswith(".parquet")]) > 1
    assert postings_store.postings_for_terms(spark, path, ["person"]).distinct().count() == 200_000


def test_no_task_sorts_the_whole_list_of_a_hot_type(spark):
    postings = spark.range(20_000).selectExpr("'hot' object_type", "concat('d', id) document_id").union(spark.createDataFrame([("rare", "d1")]))
    built = index.join_sorted_ids(postings, "object_type", "document_id", "documents")
    expected = ",".join(sorted(f"d{k}" for k in range(20_000)))
    assert {(r.object_type, r.documents, r.n_documents) for r in built.collect()} == {("hot", expected, 20_000), ("rare", "d1", 1)}
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        dealt = postings.repartitionByRange("object_type", "document_id")
        sizes = [r["count"] for r in dealt.where("object_type = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) > 4 and max(sizes) < 10_000


def test_rare_types_have_small_sketches(spark):
    plan = executed_plan(stats.approx_document_frequency(extract.extract_detections(lines_df(spark))))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
    pairs = [("rare", "a"), ("rare", "a"), ("rare", ""), ("rare", None), ("none", None)]
    found = stats.approx_document_frequency(spark.createDataFrame(pairs, "object_type string, document_id string"))
    assert {(t, round(n)) for t, n in found.collect()} == {("rare", 2), ("none", 0)}


def test_threshold_sweep_has_one_row_per_posting(spark):
    rows = [("car", "a", 0.95), ("car", "a", 0.3), ("car", "b", 0.5), ("dog", "a", float("nan")), ("dog", "b", None), ("dog", "c", -1.0)]
    sweep = index.threshold_sweep(spark.createDataFrame(rows, "object_type string, document_id string, confidence double"), (0.0, 0.5, 0.99))
    # Rows are multiplied by thresholds after the last exchange only, which stands first in the plan.
    plan = executed_plan(sweep)
    assert plan.index("Generate") < plan.index("Exchange") and plan.count("Generate") == 1
    assert {(r.threshold, r.object_type, r.n_documents, r.total_instances) for r in sweep.collect()} == {(0.0, "car", 2, 3), (0.5, "car", 2, 2)}
