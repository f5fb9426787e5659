"""Preparation of text corpora for language-model training, as distributed Spark jobs.

Each module holds one operation with its own general interface; ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
