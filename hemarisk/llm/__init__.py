"""Text corpus preparation for language model training.

Operators take and return document DataFrames with an integer `doc_id` and a `text` column. The
`jobs` module applies them to the tables in a data directory.
"""
