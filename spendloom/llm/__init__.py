"""Text corpus preparation for language model training.

The operators take DataFrames. Unless documented otherwise, `docs` has an integer `doc_id` column
and a `text` column, and edge cases are handled as follows:

- Null text is treated as an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ID are dropped, because no result could reference them.
- Other columns are never read, so their names cannot collide.
- Empty input produces an empty result with the usual schema.
- Texts are processed whole. A task holds a few megabytes of them at a time, or one longer text.

Nothing else in the library imports this package.
"""
