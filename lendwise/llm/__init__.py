"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``buffers`` and ``bytepair`` are shared helpers.
Nothing outside this subpackage imports it.
"""
