"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (an id, a text, and
whatever other columns travel along): packing into training windows, licence
scans, line and near-duplicate removal, secret scans, token counts, benchmark
decontamination, toxicity and quality classifiers, and quality rules.
"""
