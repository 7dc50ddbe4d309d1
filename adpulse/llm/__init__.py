"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`adpulse.llm.queries` applies
them to the ``documents``, ``embeddings`` and ``benchmark`` tables.
"""
