"""aerograph: flight-network analytics on Spark DataFrames.

Flight records become a directed, distance-weighted graph of airports and
routes.  Every job is a DataFrame plan that Catalyst optimises and the JVM
executes; iterative graph searches are loops of joins and aggregates whose
state is written to the session's checkpoint folder between rounds.

Subpackages:

* ``sources``   -- table loading and validation of raw CSV feed lines
* ``functions`` -- reusable column expressions (fares, great-circle distance, ...)
* ``operators`` -- DataFrame-to-DataFrame building blocks (graph, degrees,
  shortest paths, components, PageRank, sketches, merges, a delay model)
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result
* ``streaming`` -- Structured Streaming jobs over landed feed lines
"""

__version__ = "0.1.0"
