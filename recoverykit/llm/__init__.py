"""Operators for preparing language-model training data with Spark.

Text tables have the columns ``doc_id`` and ``text`` and any others; web
pages, conversations and embeddings have tables of their own.
"""
