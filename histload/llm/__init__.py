"""Preparing text corpora for language models: reading web archives,
tokenizing, finding licences and personal data, removing copies and near
copies, scoring quality and packing sequences.

Each module holds one operator on DataFrames; :mod:`histload.llm.jobs` runs
them over the tables of a corpus folder.
"""
