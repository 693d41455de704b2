"""DataFrame transformations. None of them reads or writes the caller's files.

Unless documented otherwise, ``messages`` has one row per chat message with the columns returned by
``parsing.extract_messages``, plus ``sentiment`` where the result requires it.
"""
