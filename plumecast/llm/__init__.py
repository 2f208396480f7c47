"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases consistently:

- A null text is treated as empty. Texts are never truncated, so a task's memory scales with its longest text.
- Rows with the same id and text are one document. Rows with the same id but different texts are distinct documents.
  Null is a valid id and sorts first. Each operator states whether its output is per row or per document.
- Other columns are ignored unless an operator names them. When input columns are passed through, an output column
  replaces the input column of the same name.
- An empty input produces an empty result with the usual schema.
"""
