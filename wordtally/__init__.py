"""wordtally: word-frequency analysis of large text collections on Apache Spark.

Sub-packages:

* :mod:`wordtally.functions` -- column expressions (split, clean, tokenize, ...)
* :mod:`wordtally.sources`   -- declared table schemas, text-file scans, literal lists
* :mod:`wordtally.operators` -- DataFrame operators (counts, ranking, sketches, pairs)
* :mod:`wordtally.plans`     -- end-to-end batch jobs over the input tables
* :mod:`wordtally.streaming` -- Structured Streaming jobs over the line feed and loads
"""

__version__ = "0.1.0"
