"""Subscription analytics on Spark: staging, star schema, incremental facts,
data checks, reports, streaming loads and models for a subscription business."""
