"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame:

* ``secrets``    - credentials in versioned files, through a ledger of scanned blobs
* ``lengths``    - exact histogram of encoded document lengths
* ``simhash``    - near-duplicate groups of 64-bit fingerprints
* ``repeats``    - long byte strings that occur more than once
* ``exact``      - exact duplicates, through a minimal perfect hash of known digests
* ``quality``    - learned decision lists over text statistics
* ``lines``      - blocks of lines that an earlier document holds already
* ``packing``    - documents packed into sequences of fixed length
* ``pages``      - main text of web pages
* ``mixing``     - sources repeated or thinned to target weights
* ``negatives``  - hard negatives of labelled vectors, by exact inner products
* ``whitening``  - whitened principal components of vectors
* ``bytepairs``  - byte-level BPE, texts to token ids and back

``jobs`` applies them to a folder of tables.
"""
