"""Prepare a text corpus for training language models: filter, deduplicate, tokenize, format and shard it.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Ids may be null or duplicated, and each
row is treated as a document. Operators that add columns overwrite input columns of the same name, like `withColumn`.
Operators that filter documents or remove passages preserve all input columns, regardless of name. Empty input produces
an empty result.

A text is never split across tasks, so task memory must be able to hold a few copies of the longest one.
"""
