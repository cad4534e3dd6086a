"""Prepare language model training data from raw text.

Nothing else in the library depends on this package. Operators that add columns overwrite input
columns of the same name and pass all others through unchanged.
"""

from marketlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
