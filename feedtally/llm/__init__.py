"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a ``text`` column and, where identity matters, an integer ``doc_id``.
Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each row is one document, so duplicate rows are counted separately and get identical results;
- empty input produces an empty result with the usual schema;
- other columns pass through unchanged, including nulls, unless an output column of the same name overwrites them.

Nothing else in the library imports this package.
"""
