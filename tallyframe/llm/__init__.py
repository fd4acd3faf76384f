"""Text corpus preprocessing for language model training.

========================  ==============================================================================
``exact_dedup``           Exact deduplication against a persistent digest index
``simhash``               Near-duplicate detection by Hamming distance of SimHash fingerprints
``repeats``               Detection of long repeated passages with run-length Burrows-Wheeler indexes
``decontamination``       Test set overlap detection with an Aho-Corasick automaton
``toxicity``              Toxicity detection from fuzzy lexicon matches and their context
``licenses``              File license detection by TF-IDF similarity and directory inheritance
``url_filter``            URL filtering with rules and gradient-boosted trees
``language_model``        Log-probabilities under a log-bilinear model of the corpus
``bpe``                   Byte-level BPE encoding and decoding
``token_files``           Token ids stored in patched frame-of-reference blocks
``queries``               Queries that apply each operator to a directory of tables
========================  ==============================================================================

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty. Other columns are ignored, or passed through unchanged by the ``drop_*`` filters, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
