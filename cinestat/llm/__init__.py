"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame and the query that applies it to a whole table:

* ``warc``            - write pages as web archives with revisit records; splittable reader.
* ``licenses``        - licence notices found through the rare words of their templates.
* ``bpe``             - byte-level BPE encoding and decoding.
* ``decontamination`` - benchmark passages in documents, also reordered ones.
* ``quality_rules``   - a ledger of rule outcomes with versioned policies and ablations.
* ``main_text``       - article text of web pages.
* ``quality_model``   - boosted trees over document statistics.
* ``sharding``        - weighted hash tree of regions, racks and shards.
* ``urls``            - URL rules and a weighted vocabulary of unwanted terms.
* ``near_duplicates`` - weighted MinHash classes of near-identical documents.
* ``importance``      - documents drawn for their likeness to a target collection.
* ``nearest_vectors`` - nearest embeddings by multiprobe hashing.
* ``spelling``        - words one letter apart, and the form that most texts use.
"""
