"""Preparation of language-model training data: one module per operator, each DataFrame in, DataFrame out.

``jobs`` applies them to the tables ``documents``, ``pages``, ``embeddings``, ``labels`` and
``conversations`` of a folder. Nothing else in the library imports this sub-package.
"""
