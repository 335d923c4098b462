"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its modules are pickled by value with the
tasks that use them, so executors need only NumPy, Arrow, ``xxhash`` and ``tokenizers``.
"""

from skyledger.session import register_module_by_value

register_module_by_value(__name__)
