"""Preparing text for training language models: filters, deduplication, packing, archives, tokens.

The functions here that run in Python workers are pickled by value, so
executors need only PySpark and the libraries a module imports.
"""

from tallyflow.functions.shipping import ship_by_value

ship_by_value(__name__)
