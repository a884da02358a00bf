"""Operators that turn a table of documents into training data for language models.

They read the `doc_id` and `text` columns, plus `lang` or `source` where documented. Unless a
function states otherwise, null text is treated as empty, duplicate rows are counted separately,
empty input produces empty output, and an output column overwrites an input column of the same
name. Texts are never truncated.
"""
