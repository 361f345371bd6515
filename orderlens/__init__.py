"""orderlens: order-event analytics as Spark jobs.

Decodes broker-shaped order logs (JSON and framed Avro) into validated
tables, applies the high-value and fraud rules, keeps windowed counts and
sales with a late-data policy, and answers period-comparison reports, in
batch and as Structured Streaming queries. Job entry points live in
``orderlens.plans``.
"""
