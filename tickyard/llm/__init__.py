"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``runs.py`` applies them to landed tables.
"""
