"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and a thin
query of ``(spark, folder)`` that applies it to a whole table:

* ``quality`` - document quality from a sparse set of rules
* ``language`` - language by compression with per-language dictionaries
* ``exact_dup`` / ``near_dup`` - exact copies and near copies
* ``bpe`` - byte pair encoding and decoding
* ``packing`` - fixed-length training sequences of related documents
* ``token_files`` - token ids in ORC files
* ``warc`` - web archives with a record index
* ``neighbours`` - exact top-k vector search
* ``language_model`` - document log-likelihood under a recurrent model
"""
