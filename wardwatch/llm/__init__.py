"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator; `queries` applies them to a data directory. Nothing
else in the library depends on this package.
"""
