"""Preparing text corpora for training language models: cleaning, deduplicating, mixing,
tokenising and packing documents, as Spark jobs."""
