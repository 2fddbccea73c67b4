"""Operators that turn a text corpus into training data for language models.

Most take a table with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, they handle edge cases
the same way:

- Null text is treated as empty, and text is never truncated.
- Every input row gets its own result, even if its ``doc_id`` is null or duplicated. Identical rows get identical results.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
