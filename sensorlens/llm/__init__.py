"""Prepare a text corpus for language-model training: filter, deduplicate, redact, count and pack.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. The following rules
apply to all operators; see each operator's docstring for additional ones:

- Null text is treated as an empty string. Input text is never truncated.
- Null ids, duplicate ids and duplicate rows are allowed, and empty input gives an empty result.
- Other columns never affect the result. An operator that adds columns overwrites input columns
  with the same name and leaves the rest unchanged.
"""
