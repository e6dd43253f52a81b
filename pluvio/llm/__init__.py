"""Preparing text corpora for training language models.

Each module holds one operation on tables of documents or vectors: ``language``, ``near_duplicates``,
``decontamination``, ``surrogates``, ``packing``, ``sharding``, ``suffix_tree``, ``token_counts``,
``licenses``, ``neighbours``, ``vector_codes``, ``quality_rules`` and ``whitening``. ``queries`` applies them to the tables of a folder.

The operations read the columns that they name and ignore all others, whatever those are called.
"""
