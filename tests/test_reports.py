"""Reports, suggestions and ranked search against plain-Python versions, on whole test tables."""

from __future__ import annotations

import collections
import itertools
import math
import os

import pytest
import expected as X
from tessera.plans import saved_index_queries as sq


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_ignored_lines_of_a_saved_index(spark, tables):
    rows = X.rows(tables, "index_lines", ["source_file", "line_no", "line"])
    last = {}
    for source, number, line in sorted(rows):
        fields = line.strip().split("\t")
        if len(fields) > 1:
            last[fields[0]] = (source, number)
    expected = set()
    for source, number, line in rows:
        fields = line.strip().split("\t")
        if fields == [""]:
            expected.add((source, number, line, "blank"))
        elif len(fields) == 1:
            expected.add((source, number, line, "no_list"))
        elif last[fields[0]] != (source, number):
            expected.add((source, number, line, "replaced"))
        elif not fields[1]:
            expected.add((source, number, line, "no_ids"))
    assert expected and as_set(sq.saved_index_ignored_lines(spark, tables)) == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]
