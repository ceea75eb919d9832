"""Command line: ``python -m tessera <job> ...`` runs a build or a batch search on Spark.

  build IN OUT [--postings DIR]               plain index of the JSON Lines under IN
  build-stats IN OUT [-c T]                   statistics index at threshold T (default 0.0)
  merge SAVED IN OUT                          saved index refreshed with the records under IN
  search INDEX (--search T | --and T... | --or T... | --not INC EXC | --stats | --list)
  commands INDEX COMMANDS OUT                 answer a Parquet table of typed commands

The session comes from ``spark-submit`` or the local defaults; ``spark.checkpoint.dir`` must
name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _terms(arg: str) -> list[str]:
    return [] if arg == "-" else arg.split(",")


def print_rows(df) -> None:
    """Print every row as tab-separated text, fetching one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join(map(str, row)))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="job", required=True)
    b = sub.add_parser("build")
    b.add_argument("input_path")
    b.add_argument("output_path")
    b.add_argument("--postings")
    b.add_argument("--quarantine")
    w = sub.add_parser("build-words")
    w.add_argument("articles")
    w.add_argument("output_path")
    w.add_argument("--postings")
    bs = sub.add_parser("build-stats")
    bs.add_argument("input_path")
    bs.add_argument("output_path")
    bs.add_argument("-c", "--confidence", type=float, default=0.0)
    m = sub.add_parser("merge")
    m.add_argument("saved_index")
    m.add_argument("input_path")
    m.add_argument("output_path")
    s = sub.add_parser("search")
    s.add_argument("index")
    s.add_argument("--stored", action="store_true", help="the index is a postings table that a build has stored")
    g = s.add_mutually_exclusive_group(required=True)
    g.add_argument("--search")
    g.add_argument("--and", dest="and_terms", nargs="+")
    g.add_argument("--or", dest="or_terms", nargs="+")
    g.add_argument("--not", dest="not_terms", nargs=2, metavar=("INCLUDE", "EXCLUDE"))
    g.add_argument("--stats", action="store_true")
    g.add_argument("--list", action="store_true")
    c = sub.add_parser("commands")
    c.add_argument("index")
    c.add_argument("commands")
    c.add_argument("output_path")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    from tessera.operators import commands, search, stats
    from tessera.plans import jobs
    from tessera.sources.index_text import read_saved_index
    from tessera.sources.postings_store import postings_for_terms, read_postings

    if args.job == "build":
        print(json.dumps(jobs.build_object_index_job(spark, args.input_path, args.output_path, args.postings, quarantine_path=args.quarantine), default=str))
    elif args.job == "build-words":
        print(json.dumps(jobs.build_word_index_job(spark, args.articles, args.output_path, args.postings)))
    elif args.job == "build-stats":
        print(json.dumps(jobs.build_object_index_with_stats_job(spark, args.input_path, args.output_path, args.confidence)))
    elif args.job == "merge":
        print(json.dumps(jobs.merge_saved_index_job(spark, args.saved_index, args.input_path, args.output_path)))
    elif args.job == "search":
        postings = read_postings(spark, args.index) if args.stored else read_saved_index(spark, args.index)
        terms = [args.search] if args.search else args.and_terms or args.or_terms or [t for x in args.not_terms or () for t in _terms(x)]
        if args.stored and terms and not (args.not_terms and args.not_terms[0] == "-"):
            postings = postings_for_terms(spark, args.index, terms)
        if args.stats:
            print_rows(stats.saved_index_stats(postings))
            print_rows(stats.document_frequency(postings))
            return
        if args.list:
            print_rows(stats.list_types(postings))
            return
        if args.search:
            hits = search.search_term(postings, args.search)
        elif args.and_terms:
            hits = search.search_all(postings, args.and_terms)
        elif args.or_terms:
            hits = search.search_any(postings, args.or_terms)
        else:
            hits = search.search_not(postings, _terms(args.not_terms[0]), _terms(args.not_terms[1]))
        print_rows(hits.orderBy("document_id"))
    elif args.job == "commands":
        cmds = spark.read.parquet(args.commands)
        postings = read_saved_index(spark, args.index)
        search.summarize_hits(postings, commands.search_queries(cmds), id_col="command_id").write.mode("overwrite").parquet(args.output_path)
        print_rows(commands.unrecognised_commands(cmds))


if __name__ == "__main__":
    main()
