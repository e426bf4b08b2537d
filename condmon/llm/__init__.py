"""Operators for preparing language-model training text.

Each module holds one operator that takes and returns DataFrames:

* ``exact_dedup``   copies found by composable polynomial fingerprints
* ``reply_trees``   reply trees formatted as conversations with a loss mask
* ``pieces``        SentencePiece encoding and decoding
* ``grading``       ordinal quality grades
* ``mixing``        mixing sources to target weights
* ``ngram_join``    documents linked by their common word shingles
* ``simhash``       fingerprints that stay close when texts are close
* ``token_store``   token ids in compressed files with rank and select
* ``attention_lm``  log probabilities by a small self-attention model
* ``language_id``   language by error-correcting output codes

``flat`` and ``components`` are shared helpers, ``shipping`` makes the package
importable on executors, and ``queries`` applies the operators to the tables
of a data folder.
"""
