"""Preparing text corpora for language-model training.

Each module holds one operation: packing, exact and near duplicates, token
counts, benchmark decontamination, URL rules, chat formatting, quality and
toxicity scores, and main-text extraction.  Spark reads, splits and shuffles the
rows; inside a task the work on texts is done on whole Arrow batches.
"""
