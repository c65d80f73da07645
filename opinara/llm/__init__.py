"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents; :mod:`opinara.llm.jobs` applies
them to whole tables with production parameters.
"""
