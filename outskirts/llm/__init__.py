"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator says otherwise:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- A null text is treated as empty, and long texts are never truncated.
- Every input row produces one output row, so an empty input produces an empty output.
- A document is identified by the composite key of id and text. Ids may therefore be null or duplicated, and
  rows with the same id and text get the same result.
- Other columns pass through. An input column with the same name as an output column is overwritten.
"""
