"""tarmac: find airports whose weather-delay histories behave alike, on Spark.

Raw on-time flight lines become hourly mean weather delays per airport; the
sparse hourly series give a pairwise delay-distance matrix; k-medoids groups
the airports, and a radius vote assigns further airports to the groups.  The
distance, clustering and classification operators take column names, so they
serve any entity and time slot.
"""

__version__ = "0.1.0"
