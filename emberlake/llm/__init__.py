"""Operators for preparing language-model training data: filtering, deduplication,
scanning, mixing and packing of documents, pages and embeddings.

Each module holds one operator, which takes a DataFrame and works on all of its
rows, and one ``(spark, data_dir)`` query that runs it over its table.
"""
