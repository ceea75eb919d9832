"""tessera: an inverted-index engine for object detections and free text, built on Spark.

Raw JSON Lines detection records become a postings table ``(object_type, document_id)``;
free text becomes a word postings table ``(word, doc_id)``. Both are searched with term, AND,
OR and NOT queries, one at a time or as whole tables of typed commands, and both can be
exported as the classic ``term<TAB>id1,id2`` text index.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark expressions, so
parsing, indexing and search all run distributed and are planned by Catalyst.
"""
