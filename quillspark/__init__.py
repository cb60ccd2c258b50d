"""Text analytics of declaration comments on Spark.

Health-care teams file yearly compliance declarations with free-text comments. This package
turns those comments into cleaned documents, token tables, document-term matrices, topic
models and their quality measures, dashboard tables, compliance classifiers and vector
similarity searches. Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
