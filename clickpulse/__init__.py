"""clickpulse: event-time analytics for e-commerce clickstreams and web access logs on Spark.

The package turns raw behaviour feeds and access logs into typed tables, counts events over
sliding and tumbling event-time windows, ranks the hottest items and pages per window, and
handles late data by arrival order, in batch and in Structured Streaming.

Layout:
    sources    typed readers for the landing tables and strict parsers for raw text lines
    functions  column expressions: text trimming, strict numbers, log times, text reports
    operators  windowed counts, per-window rankings, arrival-order lateness, sketches
    plans      the jobs, each a function of (spark, folder) returning a DataFrame
    streaming  the same jobs over Structured Streaming with restartable state
"""

__version__ = "0.1.0"
