"""Operators that prepare a text corpus for training language models.

Each module implements an operator or part of one; ``plans`` applies them to a directory of tables.

A *corpus* is any DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, an operator
preserves all input rows and columns and adds its own columns, overwriting any with the same name.
It processes texts of any length without truncation, treats null text as empty, and returns an empty
result for empty input. IDs may be null or duplicated: rows are identified by ID and text together.
"""

from threadtone.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
