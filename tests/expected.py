"""Brute-force expected results for every registered query, computed in plain Python.

Each function takes the folder of Parquet tables and returns a list of row tuples in the
query's column order. Inputs are small test tables, read whole with pyarrow.
"""

from __future__ import annotations

import collections
import math
import struct

import pyarrow.parquet as pq


def rows(tables_dir, name, cols):
    t = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(cols)).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0] if math.isfinite(x) else x


def index_of(postings):
    idx = collections.defaultdict(set)
    for t, d in postings:
        idx[t].add(d)
    return idx


def joined(ids):
    return ",".join(sorted(ids))


def commands(tables_dir):
    return rows(tables_dir, "search_commands", ["command_id", "session_id", "issued_at", "command"])


def unexportable(postings):
    idx = index_of(postings)
    ws_stripped = {t.lstrip() for t in idx if t[:1].isspace()}
    out = set()
    for t, ids in idx.items():
        last = max(ids)
        for d in ids:
            bad = (
                any(ch in t for ch in "\t\n\r")
                or t[:1].isspace()
                or t in ws_stripped
                or any(ch in d for ch in ",\t\n\r")
                or (d == "" and len(ids) == 1)
                or (d[-1:].isspace() and d == last)
            )
            if bad:
                out.add((t, d))
    return out
