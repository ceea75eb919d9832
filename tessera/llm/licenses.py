"""License scans by a positional index of rare words, in DataFrame expressions alone.

Each template keeps its two rarest words and where they stand in it. A document's places of such
words, moved back by that offset, are the places where the template could begin; places that both
words agree on are intersected, and there the template's key phrase has to stand in full.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that state a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wording of licences: label, template and the phrase in it that must be there word by word.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license version", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rarest(words: list[str], frequency: Counter, count: int = 2) -> list[int]:
    """Places of the ``count`` words that the fewest templates use; long words win ties."""
    order = sorted(range(len(words)), key=lambda k: (frequency[words[k]], -len(words[k]), k))
    return sorted(order[:count])


def _starts(words: list[str], anchors: list[int]) -> str:
    """SQL for the places where all anchor words stand as in the template."""
    sets = [f"transform(filter(_rare, r -> r.word = '{words[k]}'), r -> r.place - {k})" for k in anchors]
    return sets[0] if len(sets) == 1 else f"array_intersect({', '.join(sets)})"


def _equal_at(words: list[str], offset: int = 0) -> str:
    """SQL condition that ``words`` stand ``offset`` words after place ``p``."""
    listed = ", ".join(f"'{w}'" for w in words)
    return f"p + {offset} >= 0 and slice(_words, greatest(p + {offset}, 0) + 1, {len(words)}) = array({listed})"


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that each document names.

    Words are runs of letters and digits without the case of A-Z; everything outside ASCII
    counts as a letter. Returns the id, ``n_words``, ``phrases`` (array of label and first word,
    counted from 0, of every place of a phrase in ``PHRASES``), ``templates`` (array of label,
    first word and share of the template's words that stand in their places) for templates whose
    key phrase was verified. Both are empty for null texts.
    """
    frequency = Counter(w for _, t, _ in TEMPLATES for w in set(t.split())) + Counter(w for p in PHRASES for w in p.split())
    rare: set[str] = set()
    phrases, templates = [], []
    for phrase, label in PHRASES.items():
        words = phrase.split()
        anchors = rarest(words, frequency, 1)
        rare.update(words[k] for k in anchors)
        phrases.append(f"transform(filter({_starts(words, anchors)}, p -> {_equal_at(words)}), p -> struct('{label}' as label, p as start))")
    for label, template, key in TEMPLATES:
        words, inner = template.split(), key.split()
        offset = next(k for k in range(len(words)) if words[k : k + len(inner)] == inner)
        anchors = [offset + k for k in rarest(inner, frequency)]
        rare.update(words[k] for k in anchors)
        standing = " + ".join(f"int(coalesce(get(_words, p + {k}) = '{w}', false))" for k, w in enumerate(words))
        templates.append(
            f"transform(filter({_starts(words, anchors)}, p -> {_equal_at(inner, offset)}), "
            f"p -> struct('{label}' as label, greatest(p, 0) as start, double({standing}) / {len(words)} as share))"
        )
    listed = ", ".join(f"'{w}'" for w in sorted(rare))
    lower = F.translate(F.coalesce(F.col(f"`{text_column}`"), F.lit("")), ASCII_UPPER, ASCII_LOWER)
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    places = f"filter(transform(_words, (w, k) -> if(w in ({listed}), struct(w as word, k as place), null)), r -> r is not null)"
    found = docs.select(F.col(f"`{id_column}`"), words.alias("_words")).withColumn("_rare", F.expr(places))
    return found.select(
        id_column,
        F.size("_words").cast("bigint").alias("n_words"),
        F.expr(f"concat({', '.join(phrases)})").alias("phrases"),
        F.expr(f"if(size(_rare) = 0, array(), concat({', '.join(templates)}))").alias("templates"),
    )


def joined_labels(*labels: Column) -> Column:
    """Distinct labels of all arrays, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
