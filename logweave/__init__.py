"""logweave: log and clickstream analytics on Spark DataFrames.

Raw delimited logs become typed tables; reports cover ad funnels, shop sessions,
IP-range geolocation, web and course traffic, word counts and order revenue, in
batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
