"""marquee: a Spark-native analytics and recommendation engine for a movie-streaming service.

The library is a set of DataFrame functions grouped by role:

* ``marquee.sources``   - declared schemas, table readers, snapshot writers and exports;
* ``marquee.functions`` - column expressions (masking, scores, star bars, parsing);
* ``marquee.operators`` - relational building blocks (staging, marts, merges, ranking,
  factorisation, scoring, recommendation, data checks);
* ``marquee.plans``     - whole jobs that read a folder of source tables and return results;
* ``marquee.streaming`` - the change merges driven by Structured Streaming.
"""

__version__ = "0.1.0"
