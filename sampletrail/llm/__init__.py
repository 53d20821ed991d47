"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Each module provides one DataFrame-to-DataFrame operator; ``queries`` applies them to a directory of tables.

=====================  ==============================================================================
``quality``            filters documents with regularised quadratic discriminant analysis
``url_filter``         allows or blocks URLs by rule, falling back to boosted trees if none matches
``license_scan``       detects licence statements with the ordered signatures in ``license_rules``
``simhash``            clusters near-duplicate documents with the Hamming join in ``gray_index``
``lz_fingerprint``     approximates compression-based similarity from Lempel-Ziv phrases
``top_k``              finds exact nearest neighbours, pruning by segment means and deviations
``mixing``             mixes sources to target weights using a low-discrepancy schedule
``tokenization``       encodes and decodes SentencePiece tokens with the tables in ``piece_model``
``chat_tree``          formats conversations with ``chat_template`` and packs them into prefix trees
``warc``               reads and writes web archives using the record format in ``warc_format``
=====================  ==============================================================================

Operators that add columns overwrite existing columns of the same name and preserve all others. Executors need
numpy, pyarrow, xxhash and pyahocorasick, but not this package: its code is pickled by value with the tasks.
"""
