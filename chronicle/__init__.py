"""chronicle: Spark-native analytics for long-format public-health indicator data.

``chronicle.plans.runs`` lists every runnable query as ``(spark, data_dir) -> DataFrame``;
``chronicle.plans.gold`` publishes the gold-layer tables; ``chronicle.operators`` holds the
column-parameterised DataFrame operators they are built from.
"""

__version__ = "0.1.0"
