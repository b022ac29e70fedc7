"""Operators that build an LLM training corpus from web pages and raw documents.

All operators follow these conventions, plus any stated in their own docstrings:

- A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty, and text is always read in full.
- Other columns are passed through. An output column overwrites an input column of the same name.
- Rows with the same id and text count as one document: all of them are returned, with the same result.
  Rows with the same id but different text are distinct documents.
- Operators that compare documents skip rows with a null id and return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
