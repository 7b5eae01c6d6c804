"""Prepare a text corpus for language model training.

Documents are rows with `doc_id` and `text`; pages have `page_id`, `url` and `html`. Each operator
reads only the columns it specifies, so other columns can have any name. Unless documented
otherwise, it returns one row per input row (even for null ids or duplicate rows), treats null
text as empty, and returns an empty result for empty input.
"""
