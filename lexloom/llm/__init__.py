"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack it.

Every operator takes a DataFrame with a string column `text` and, where documents need an
identifier, a long column `doc_id`. Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Texts are never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
- Other columns pass through, except that an output column overwrites an input column of the same name.

Token ids are a binary column of little-endian unsigned 32-bit integers, the format training data loaders expect.
Nothing else in lexloom depends on this package.
"""
