"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

All operators follow these conventions:

- An operator reads only the columns listed in its docstring and defines its own output columns.
  Other input columns are ignored, regardless of their names.
- Null text is treated as an empty string, and text is never truncated.
- Unless documented otherwise, an operator returns one row per input row, including duplicate rows
  and rows with null ids. Empty input produces empty output.
"""
