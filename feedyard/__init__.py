"""feedyard: Spark jobs for a feed of community-event messages.

The library lands raw feed lines, validates and flattens them into event,
category, group and venue tables, keeps current (latest-version) tables,
answers dashboard counts and rankings, and prepares and classifies event
descriptions with Spark ML.  Every job is a DataFrame transformation, so
Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
