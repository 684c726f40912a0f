"""Preparing text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames:
quality scores and rules, near-duplicate groups, benchmark decontamination,
language identification, packing, sharding, token counts, chat transcripts
and web archives. ``jobs`` applies each to a folder of tables.
"""
