"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and archives.

Nothing else in the library depends on this package. Documents are rows with `doc_id` and `text` columns;
any other columns are user-defined. Ids must be integers; other types raise a TypeError immediately.
"""
