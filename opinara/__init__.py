"""Survey and sentiment analytics on Spark.

Loads questionnaire exports into typed tables under the source system's write
rules, reports on surveys, models and the analysis backlog, and decides which
surveys may be published. Everything runs as DataFrame and Spark SQL jobs.
"""

__version__ = "0.1.0"
