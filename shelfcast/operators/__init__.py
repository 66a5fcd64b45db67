"""Storage-independent DataFrame transformations.

Most are lazy. Those that need a row count or reuse an intermediate result checkpoint it eagerly to
the shared folder.
"""
