"""Operators that prepare text for language-model training.

Each module holds one operator and a ready-made query over a folder with a ``documents`` table
(``doc_id, text, lang, source, n_chars``). Nothing outside this subpackage imports it.
"""
