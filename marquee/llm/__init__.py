"""Preparing text corpora for language-model training.

Every operator takes a table of documents (``doc_id``, ``text``, ``source`` and
any further columns) or of vectors, and returns a DataFrame. The functions
taking ``(spark, tables_dir)`` apply an operator to a whole table folder.
"""
