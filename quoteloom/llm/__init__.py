"""Text preprocessing for language model training: filtering, deduplication, search and encoding.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` columns. They
process documents in full, regardless of length, and return no rows for empty input. Operators that
add columns overwrite any with the same name and preserve the others; all other operators ignore
extra columns. Nothing else in the library imports this package.
"""

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
