"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` and follows these rules:

* Null text is treated as empty, and texts of any length are processed without truncation.
* Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
* Other columns are never read, so their names and null values have no effect. Filters pass them
  through unchanged.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate ``doc_id`` values.
"""
