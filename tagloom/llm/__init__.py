"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents, with a long ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- extra columns are ignored, regardless of their names;
- empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""
