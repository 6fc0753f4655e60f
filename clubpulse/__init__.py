"""clubpulse: attendance analytics for sports clubs on Apache Spark.

Rosters, weekly check-in counts, compliance against attendance targets,
event attendance reports, identity matching and bulk change jobs, each
expressed as DataFrame transformations over the club tables.
"""

__version__ = "0.1.0"
