"""Text preparation for language-model training: extract, filter, deduplicate, score, mix, tokenise and store.

The operators work on any DataFrame; ``jobs`` applies them to the stored tables. Unless documented otherwise, a word
is a run of characters other than ASCII whitespace, null text is treated as empty, invalid UTF-8 bytes are treated as
U+FFFD, and empty input gives an empty result. Output columns overwrite input columns of the same name.
"""
