"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with ``text`` and, where identity matters, an integer
``doc_id``. Unless documented otherwise, an operator returns one row per input row, including
duplicates, and no rows for empty input. Other columns pass through unchanged regardless of name or
value, except that an output column overwrites an input column with the same name.
"""

from aisleflow.session import ship_module_with_tasks

ship_module_with_tasks(__name__)
