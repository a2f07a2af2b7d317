"""Click-to-registration attribution on Spark.

The package answers one question: which ad creative brought in a newly
registered user?  It decodes ad-click postbacks and API-gateway logs, sets
unusable records aside with a reason, pairs each registration with at most
one click of the same device, and writes the attributions to a search index.

Modules:

* ``sources``   -- queue topics (Kafka or their table dumps) and export files.
* ``functions`` -- strict JSON column expressions shared by every stage.
* ``operators`` -- cleaning, quarantine, the pair-once join, index documents.
* ``plans``     -- the batch jobs and reports built from the operators.
* ``streaming`` -- the live jobs on Structured Streaming.
* ``sinks``     -- the bulk search-index writer and the quarantine writer.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
