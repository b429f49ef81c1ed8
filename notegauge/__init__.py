"""Clinical documentation analytics on Apache Spark.

The package conforms health-record exports, cleans visit records, and reports on the turnaround
time and quality of visit notes. ``notegauge.plans`` contains the end-to-end jobs; the domain
packages contain the DataFrame transformations that those jobs use.
"""

__version__ = "0.1.0"
