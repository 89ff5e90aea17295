"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
tokenisation, vector search and web archives, as Spark jobs over document tables."""
