"""crashlake: a PySpark analytics engine for traffic-collision data.

Raw collision records arrive as bulk file landings, poll pages, intake POST bodies
and a message topic. crashlake validates and normalises them into one typed
``incidents`` table, builds a star schema and running summaries from it, and
answers dashboard questions (casualty tiles, peak hours, leading contributing
factors) as lazy Spark DataFrames. Batch and Structured Streaming jobs share the
same DataFrame transformations.
"""

__version__ = "0.1.0"
