"""Prepare text corpora for language model training: filtering, deduplication, mixing and export.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator treats null text as empty, accepts null or
duplicate IDs, and works regardless of how additional columns are named. The rest of the library doesn't depend on
this package.
"""
