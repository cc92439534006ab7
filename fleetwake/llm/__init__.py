"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library depends on this package.

=================== ==========================================================================
``quality``         Quality filtering with rule-failure tracking, versioned policies and ablations
``blocked_words``   The blocklist for one quality rule, extended from labelled documents
``language_id``     Language identification using prediction by partial matching (PPM)
``line_dedup``      Exact and fuzzy line deduplication using a segment-partition edit join
``simhash``         Near-duplicate document detection using SimHash and pivot distance tables
``passage_dedup``   Passage deduplication using suffix arrays
``decontamination`` Benchmark contamination detection using Wu-Manber search
``token_counts``    Token counting with a cache keyed by content hash
``packing``         Sequence packing using best-fit decreasing
``chat``            Conversation formatting as prefix trees of tokens
``sharding``        Equal-size sharding using histogram sort
``queries``         Entry points that run each on a folder of tables with production parameters
=================== ==========================================================================
"""

from fleetwake.session import pickle_module_by_value

pickle_module_by_value(__name__)
