"""Preparation of text corpora for language-model training.

Each module is one operator: it takes DataFrames, does the corpus-wide work as
Spark jobs, and has a `(spark, root)` function that applies it to the corpus
tables in the folder `root` (`documents.parquet`, `pages.parquet`,
`embeddings.parquet`, `labels.parquet`).
"""
