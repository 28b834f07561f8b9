"""Operators that turn raw text into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`; some also read
`lang` and `source`. Unless documented otherwise:

- null text is treated as empty, and a null id, language or source is treated as a distinct value;
- rows with the same id and text are duplicates, which count separately and get the same result;
- text is never truncated, and an empty DataFrame produces an empty result;
- other columns are passed through or ignored, and overwritten if named like an output column.
"""
