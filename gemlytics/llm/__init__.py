"""Preparing text corpora for language-model training: cleaning, deduplication,
mixing and tokenising jobs over tables of documents, embeddings and web pages."""
