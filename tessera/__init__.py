"""tessera: applied-ML data work as Spark DataFrame jobs.

Subpackages:

* ``sources``   - table, file and result readers/writers.
* ``functions`` - column-expression helpers (hashing, text tokens, statistics).
* ``operators`` - reusable DataFrame -> DataFrame operators.
* ``plans``     - named end-to-end queries over the domain tables.
* ``streaming`` - Structured Streaming versions of the scoring and state jobs.
"""

__version__ = "0.1.0"
