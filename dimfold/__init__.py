"""dimfold: cumulative snapshot tables and type-2 dimensions on Spark.

Turns period fact feeds into cumulative snapshots that carry each entity's
history as an array of structs, queries those histories, and maintains
type-2 slowly changing dimensions by backfill, per-period merge or
multi-period catch-up, with the key, domain and arrival checks a load needs.
"""

__version__ = "0.1.0"
