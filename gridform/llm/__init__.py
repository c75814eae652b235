"""Corpus preparation for language-model training: deduplication, language and
secret detection, tokenizing, packing, web archives and vector search."""
