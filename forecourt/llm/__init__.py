"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and, where it matters, ``source``).  ``queries`` applies them to a
folder of tables.
"""
