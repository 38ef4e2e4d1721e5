"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Documents are ordered by ``doc_id``, nulls last.
- Rows with the same ``doc_id`` and ``text`` count as one document, and each duplicate gets that document's result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, whatever their names. Operators that filter or rewrite documents keep them.
"""
