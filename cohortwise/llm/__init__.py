"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Unless an operator documents otherwise:

- It takes a DataFrame with an integer ``doc_id`` and a string ``text``, and returns one row per input row.
- Null text is treated as empty, and empty input produces an empty DataFrame with the usual schema.
- Other columns are passed through. A column whose name matches an output column (case-insensitively) is
  overwritten; no other column names are reserved.
- Texts are never truncated. Each task expands a few megabytes of text at a time, and processes longer texts in
  chunks of that size.
"""
