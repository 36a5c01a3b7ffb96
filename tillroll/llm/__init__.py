"""Preparing text corpora for training: filtering, deduplication, privacy, tokenising.

Every operator takes a DataFrame of documents with `doc_id` and `text`; other columns
are ignored, whatever their names. Each module ends with a query of (spark, folder)
that applies its operator to the folder's whole `documents` table.
"""
