"""Operators that prepare text for training language models.

Each operator reads only its documented columns and ignores all others, regardless of name. The rest
of the library does not depend on this package.
"""
