"""Operators that prepare text for training language models.

====================  ==========================================================================================
``templates``         Web page boilerplate removal, by dropping subtrees that recur across a host
``toxicity``          Toxicity scoring, by compression with toxic and non-toxic dictionaries
``quality``           Quality scoring, using a text classifier and empirical-Bayes priors for host and path
``minhash``           Near-duplicate document detection, using bottom-k sketches and exact Jaccard similarity
``passages``          Duplicate passage detection, using content-defined chunking
``periodic``          Consecutive word repetition detection, using a suffix automaton with link-cut access
``embeddings``        Near-duplicate vector detection, using p-stable hashing and exact cosine similarity
``decontamination``   Benchmark decontamination, using a generalised suffix automaton
``pii``               PII detection, using weak supervision in Spark SQL
``secret_scan``       Credential detection, using probabilistic automata inferred from labelled examples
``bpe``               Byte-level BPE encoding and decoding, using padded matrices
``preferences``       Chosen and rejected conversations as a shared prompt and two masked completions
``negatives``         Contrastive hard negative mining, using score bounds along a spanning tree of anchors
``jobs``              Built-in report jobs that run each operator on a directory of tables
====================  ==========================================================================================

The other modules are helpers. Executors need ``regex``, ``xxhash`` and ``zstandard`` as well as NumPy and PyArrow.
"""
