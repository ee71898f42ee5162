"""postlens: brand monitoring over social-media posts on Apache Spark.

Raw post messages from a topic are parsed once, enriched with location, hashtags,
keywords, lexicon sentiment, engagement and influence, stored as four fact tables
and summarised into the panels of a monitoring dashboard.  Everything is expressed
with the DataFrame API so the same operators serve batch and Structured Streaming.
"""

__all__ = ["session", "tables"]
