"""Prepare extracted text for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Any value may be null, and duplicate ids and rows are allowed. Each row is treated as a document.
- Empty input produces an empty result with the usual schema.
- Other columns are passed through without being read. An output column replaces an input column of the same name.
"""
