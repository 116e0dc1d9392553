"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents: near-duplicate
groups, decontamination against benchmark items, quality and toxicity
scores, personal data, source mixing and sharding, as well as WARC archives
and linked tool calls.  :mod:`farebox.llm.jobs` applies them to a folder of tables.
"""
