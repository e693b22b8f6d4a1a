"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and column names, and IDs are integers. An operator that adds
columns replaces input columns of the same name and passes all others through. Nothing else in the
library depends on this package.
"""
