"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a ``text``; some operators also read ``lang`` or
``source``. The rest of the library doesn't depend on this package.
"""
