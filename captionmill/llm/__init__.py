"""Prepare text corpora for language model training: extraction, filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. When an operator
passes other columns through, its output columns overwrite any with the same name. Nothing else in the library
depends on this package.
"""
