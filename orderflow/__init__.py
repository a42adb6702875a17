"""orderflow: food-delivery order streams on Spark.

Decodes JSON order messages from a topic, keeps exact totals per local date and
district, per month and weekday and per date and category, maintains a keyed
detail table (latest message wins) and a create-only search index (first
message wins), and reports on duplicates, lateness, lag and fees. The same
DataFrame operators run in batch (:mod:`orderflow.plans.batch`) and on
Structured Streaming (:mod:`orderflow.streaming.jobs`,
:mod:`orderflow.plans.streams`).
"""
