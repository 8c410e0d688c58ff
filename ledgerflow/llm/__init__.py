"""Operators that prepare text collections for language-model training.

Each module holds one operator over a table of documents or web pages. They read whole texts, keep their
working memory bounded by small blocks of text, and leave partitioning and shuffles to Spark.
"""
