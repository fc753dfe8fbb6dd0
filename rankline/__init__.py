"""rankline: recommendation and click-through-rate data work as Spark jobs.

Subpackages:

* ``sources``   -- readers with explicit schemas, quarantine of bad rows, writers.
* ``functions`` -- column expressions: seeded hashing, id lists, array math.
* ``operators`` -- DataFrame to DataFrame building blocks (encoding, sampling,
  windows, joins, global ordering, metrics).
* ``models``    -- ranking models scored and fitted on Spark executors.
* ``plans``     -- the named jobs that read the raw tables and produce results.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
