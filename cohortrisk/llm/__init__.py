"""Text corpus preprocessing for language model training.

Provides filtering, classification, deduplication, decontamination, tokenisation and vector search
as DataFrame transformations. Unless documented otherwise, each operator returns one row per input
row, overwrites columns with the same names as its outputs, and preserves all other columns.
"""

from cohortrisk.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
