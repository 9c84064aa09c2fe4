"""Operators that prepare large text corpora for training language models.

``exact_dedup``, ``near_dedup`` and ``simhash`` find repeated documents,
``neighbours`` searches embeddings and ``lexical_search`` texts, ``token_files``,
``token_counts`` and ``pieces`` turn text into tokens, ``class_lm`` and ``toxicity``
score documents, ``licenses`` finds licence statements, ``mixing`` balances domains
and ``resampling`` draws what resembles a target.  ``queries`` applies each operator
to a folder of tables.
"""
