"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- rows with a null ``doc_id`` cannot be referenced and are dropped;
- null text is treated as empty, and long text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""
