"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and selects only the columns it documents, so extra columns are ignored
and cannot cause name collisions. The rest of the library does not depend on this package.
"""
