"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Texts are always processed whole.
Modules: ``quality`` (rules), ``lengths`` (token histogram), ``packing``,
``near_duplicates``, ``repeats`` (substring duplicates), ``leaks`` (benchmark
passages), ``languages``, ``toxicity``, ``language_model``, ``captures`` (WARC),
``periodic_runs``, ``vector_duplicates``, ``vector_clusters``.
``queries`` applies each of them to stored tables.
"""
