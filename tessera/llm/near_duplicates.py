"""MinHash near-duplicate detection by an inverted join of signature coordinates.

A signature has 64 coordinates, each the smallest value of one hash function over a document's
shingles. Documents are posted under (coordinate, value). Two documents whose shingle sets have
a similarity of 0.75 agree in 48 coordinates on average, and in fewer than ``MATCHES`` with a
probability below one in a million. Pairs that agree in at least ``MATCHES`` coordinates must share
one of the 64 - MATCHES + 1 rarest postings of both, so only these are merged; very common
passages are skipped that way. Pairs with enough collisions are confirmed on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, ranges
from tessera.llm.components import connected_components, shortened
from tessera.llm.storage import checkpointed
from tessera.llm.words import NOT_SPACE, mixed, split, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
MATCHES = 31
_FUNCTIONS = np.random.default_rng(64).integers(1 << 62, 1 << 63, COORDINATES, np.uint64) << np.uint64(1) | np.uint64(1)


#: Bits that the number of a text takes from a shingle's hash while shingles are sorted.
TEXT_BITS = 12


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """52-bit hashes of the distinct shingles of each text, text after text, and where each begins.

    A text of fewer words than a shingle has its whole word sequence as one.
    """
    if len(texts) >= 1 << TEXT_BITS:
        halves = [shingles(texts.slice(0, len(texts) // 2)), shingles(texts.slice(len(texts) // 2))]
        (a, first_a), (b, first_b) = halves
        return np.concatenate([a, b]), np.concatenate([first_a, first_b[1:] + len(a)])
    words = split(texts, NOT_SPACE)
    places = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    value = windows(words.hash, ranges(words.first[:-1], places), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(places)), places)
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == length)
        value = np.concatenate([value, windows(words.hash, words.first[short], length)])
        text = np.concatenate([text, short])
    # Sorting one number per shingle is several times faster than sorting pairs of numbers.
    keys = text.astype(np.uint64) << np.uint64(64 - TEXT_BITS) | value >> np.uint64(TEXT_BITS)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    first = np.searchsorted(keys, np.arange(len(places)).astype(np.uint64) << np.uint64(64 - TEXT_BITS))
    return keys << np.uint64(TEXT_BITS) >> np.uint64(TEXT_BITS), np.append(first, len(keys))


def signatures(texts: pa.Array) -> dict[str, object]:
    """Set size, a 128-bit name of the set and the MinHash signature of each text.

    ``brief`` has the last 8 bits of each coordinate: coordinates that agree do so there too.
    """
    value, first = shingles(texts)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    signature = np.zeros((len(texts), COORDINATES), np.int32)
    names = np.zeros((2, len(texts)), np.int64)
    if len(full):
        value = mixed(value + np.uint64(1))
        for k, factor in enumerate(_FUNCTIONS):
            least = np.minimum.reduceat(value * factor, first[full])
            signature[full, k] = (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        names[0, full] = np.add.reduceat(value, first[full]).view(np.int64)
        names[1, full] = np.add.reduceat(mixed(value ^ _FUNCTIONS[0]), first[full]).view(np.int64)
    ends = np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel()))
    brief = pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel().astype(np.int8)))
    return {"n_shingles": counts, "name_a": names[0], "name_b": names[1], "signature": lists, "brief": brief}


def shingle_sets(texts: pa.Array) -> dict[str, object]:
    """The whole shingle set of each text."""
    value, first = shingles(texts)
    return {"shingles": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(value.view(np.int64)))}


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= SIMILAR_PERCENT * union).select("a", "b")


#: Columns of the two sides of a comparison, and what they are called there.
SIDE = {"n_shingles": "n", "brief": "sig", "group": "group", "posted": "posted", "short_set": "set"}
#: Ids that are sent to every worker to pick texts by; with more of them, texts are dealt by id.
SENT_IDS = 1_000_000


def sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingle sets of all documents in ``pairs``."""
    ids = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    return map_texts(docs.join(ids, "id", "left_semi"), shingle_sets, "shingles array<bigint>", "id")


COLLISIONS = "aggregate(zip_with({0}, {1}, (x, y) -> if(x = y, 1, 0)), 0, (n, x) -> n + x)"
MAY_MATCH = f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {SIMILAR_PERCENT} and {COLLISIONS.format('sig_a', 'sig_b')} >= {MATCHES}"


def pairs_between_groups(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of documents that share a posting, are in different groups and may be similar.

    ``grouped`` has a row for each document in each posting list, ``sets`` the shingles of some.
    """
    posted = grouped.groupBy("id").agg(F.sort_array(F.collect_list("posting")).alias("posted"))
    # Most members of large groups have sets by now; half as long numbers tell most of them apart.
    # Shingles of one text that become equal so are missing in its short set. Common ones may be
    # among them, so as many are added to the common numbers: no similar pair is left out.
    short = sets.select("id", F.expr("array_distinct(transform(shingles, x -> int(x & 2147483647)))").alias("short_set"))
    grouped = grouped.join(posted.join(short, "id", "left"), "id")
    common = "array_size(array_intersect(set_a, set_b)) + least(n_a - array_size(set_a), n_b - array_size(set_b))"
    similar = f"coalesce(({common}) * {100 + SIMILAR_PERCENT} >= (n_a + n_b) * {SIMILAR_PERCENT}, true)"
    a, b = (
        grouped.select("posting", F.col("id").alias(x), *[F.col(c).alias(f"{new}_{x}") for c, new in SIDE.items()])
        for x in "ab"
    )
    # Documents that meet in several lists are compared in the first one only. Whole postings
    # tell which lists these are: coordinates that agree in ``brief`` can still differ.
    coordinate = "int(shiftright(k, 32))"
    met = f"exists(posted_a, k -> k < posting and sig_a[{coordinate}] = sig_b[{coordinate}] and array_contains(posted_b, k))"
    return a.join(b, "posting").where(f"group_a < group_b and not {met} and {MAY_MATCH} and {similar}").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked, directly or over others, by similar word shingles.

    Words are what ASCII white space separates, without the case of A-Z. Two documents are
    linked if the sets of their five-word shingles have a Jaccard similarity of 0.75 or more.
    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest
    linked id) and ``kept`` (whether that is the document itself). Null texts and texts without
    words have no shingles and stay alone. Ids must be unique and not null.

    Equal sets are joined into one before anything else, so exact copies cost one row each.
    Every posting list is first compared with two of its documents only. What that leaves in
    different groups is compared pair by pair, if it collides often enough.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    schema = "n_shingles bigint, name_a bigint, name_b bigint, signature array<int>, brief array<tinyint>"
    every = checkpointed(map_texts(docs, signatures, schema, "id"))
    name = ["n_shingles", "name_a", "name_b"]
    distinct = checkpointed(every.where("n_shingles > 0").groupBy(name).agg(F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("brief").alias("brief")))

    posted = distinct.select("id", F.posexplode("signature")).select("id", F.expr("shiftleft(bigint(pos), 32) | (bigint(col) & 4294967295)").alias("posting"))
    common = posted.groupBy("posting").agg(F.count("*").alias("documents")).where("documents > 1")
    rarest_first = F.array_sort(F.collect_list(F.struct("documents", "posting")))
    lone = F.lit(COORDINATES) - F.size("found")
    merged = (
        posted.join(common, "posting")
        .groupBy("id")
        .agg(rarest_first.alias("found"))
        .select("id", F.explode(F.slice("found", 1, F.greatest(F.lit(0), F.lit(COORDINATES - MATCHES + 1) - lone))).alias("p"))
        .select("id", F.col("p.posting").alias("posting"))
        .join(distinct.select("id", "n_shingles", "brief"), "id")
    )
    merged = checkpointed(merged)

    b = merged.select("posting", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("brief").alias("sig_b"))
    # Two members of each list are compared with all others: the smallest, which makes stars of
    # copies, and one that differs from list to list, which ties together what drifts apart.
    member = F.struct("id", "n_shingles", "brief")
    centres = merged.groupBy("posting").agg(F.min_by(member, "id").alias("x"), F.min_by(member, F.xxhash64("posting", "id")).alias("y"), F.count("*").alias("n"))
    centres = centres.where("n > 1").select("posting", F.explode(F.array_distinct(F.array("x", "y"))).alias("c"))
    centres = centres.select("posting", F.col("c.id").alias("a"), F.col("c.n_shingles").alias("n_a"), F.col("c.brief").alias("sig_a"))
    stars = centres.join(b, "posting").where("a <> b").where(MAY_MATCH)
    stars = checkpointed(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sets = checkpointed(sets_of(docs, stars))
    links = checkpointed(similar_pairs(stars, sets))

    links = shortened(links)
    # Not always whole components yet, but enough to leave few pairs between different groups.
    groups = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    group = F.coalesce("component", "id")
    grouped = merged.join(groups, "id", "left").select("posting", "id", "n_shingles", "brief", group.alias("group"))
    open_lists = grouped.groupBy("posting").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("posting")
    grouped = checkpointed(grouped.join(open_lists, "posting", "left_semi"))
    rest = checkpointed(pairs_between_groups(grouped, sets))
    more = checkpointed(similar_pairs(rest, sets_of(docs, rest)))
    groups = connected_components(links.union(more))

    named = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*name, group.alias("component_id"))
    out = every.join(named, name, "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col("component_id") == F.col("id")).withColumnRenamed("id", id_column)
