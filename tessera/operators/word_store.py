"""A stored word index that follows its documents: words that a new version lacks are forgotten.

The store keeps each document's current text by document, and the distinct ``(word, doc_id)``
postings by word. A delivery of new versions is compared with the current texts of the same
documents only. What differs is taken out of or added to the postings, in the buckets of those
words; all others keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.words import search_words
from tessera.sources.bucket_store import BucketStore, StoredTable

TABLES = {
    "articles": StoredTable("doc_id bigint, fetched_at timestamp_ntz, text string", "doc_id"),
    "postings": StoredTable("word string, doc_id bigint", "word", order="word"),
}


def word_store(spark: SparkSession, path: str) -> BucketStore:
    """The word index stored at ``path``; a new one is empty."""
    return BucketStore(spark, path, TABLES)


def _words(text: Column) -> Column:
    return F.coalesce(F.array_distinct(word_tokens(text)), F.array().cast("array<string>"))


def _marked(words: Column, add: bool) -> Column:
    return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(add).alias("add")))


def refresh_word_index(store: BucketStore, texts: DataFrame) -> bool:
    """Bring the index up to date with ``texts`` (``doc_id, fetched_at, text``); False if nothing was new.

    A document's current text is the one fetched last; of several fetched then, the greatest by
    code point, null lowest. Older versions than the stored one change nothing, and so do repeated
    rows and rows without a ``doc_id``. Documents whose current text has no words have no postings.
    """
    version = F.struct("fetched_at", "text")
    delivered = texts.where("doc_id is not null").groupBy("doc_id").agg(F.max(version).alias("new"))
    buckets = store.touched("articles", delivered)
    articles = store.read("articles", buckets)
    changed = delivered.join(articles.select("doc_id", version.alias("old")), "doc_id", "left").where("old is null or new > old").checkpoint()
    if changed.isEmpty():
        return False
    before, after = _words(F.col("old.text")), _words(F.col("new.text"))
    changes = changed.select("doc_id", F.inline(F.concat(_marked(F.array_except(before, after), False), _marked(F.array_except(after, before), True))))
    changes = changes.checkpoint()
    of_words = store.touched("postings", changes)
    postings = store.read("postings", of_words).join(changes.where("not add"), ["word", "doc_id"], "left_anti")
    current = changed.select("doc_id", "new.fetched_at", "new.text")
    store.commit(
        f"refresh-{uuid.uuid4().hex}",
        replaced={
            "articles": (articles.join(changed, "doc_id", "left_anti").unionByName(current), buckets),
            "postings": (postings.unionByName(changes.where("add").select("word", "doc_id")), of_words),
        },
    )
    return True


def search_stored_words(store: BucketStore, text: str) -> DataFrame:
    """Documents whose current text has every word of ``text``; only the buckets of these words are read."""
    one = store.spark.range(1)
    return search_words(store.read("postings", store.touched("postings", one.select(F.explode(word_tokens(F.lit(text))).alias("word")))), text)
