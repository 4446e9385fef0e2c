"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every row counts as a document, including duplicate rows and rows with a null id.
- Extra columns are passed through. A column with the same name as an output column is overwritten.
- Empty input produces empty output.

Nothing else in ``duebook`` depends on this package.
"""
