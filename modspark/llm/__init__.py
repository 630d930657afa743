"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: token counts, exact and
near-duplicate removal, toxicity, language, URL rules, byte-pair encoding and
packing. ``jobs`` applies them to the tables of a corpus folder.
"""
