"""Operators that prepare a text corpus for training language models.

Input schemas are ``doc_id`` and ``text`` for documents, ``vec_id`` and ``embedding`` for vectors,
and ``page_id``, ``url`` and ``html`` for web pages. Operators that return their input rows pass
extra columns through, overwriting any that share a name with an output column. All other operators
ignore extra columns. Every operator returns an empty result for empty input.
"""

from quayflow.session import register_module_by_value

register_module_by_value(__name__)
