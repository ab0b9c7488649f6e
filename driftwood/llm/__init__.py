"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
whatever else it carries) and a ready-made job that applies the operator to the
``documents`` table of a data folder. Operators read only the columns they name, so
further columns, whatever they are called, never interfere.
"""
