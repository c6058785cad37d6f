"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each module implements one operator as a function of DataFrames; ``queries`` applies them to a directory of tables.
Unless its docstring says otherwise, an operator

* reads only its documented columns, so other columns can have any name;
* returns one row per input row, including duplicate rows and null ids, and no rows for an empty table;
* processes texts of any length without truncation.
"""
