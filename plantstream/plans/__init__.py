"""Named jobs: each takes a session and the folder holding the landed tables
(``shard_records``, ``mqtt_messages``, ``archive_lines``, ``mqtt_subscriptions``
as parquet) and returns the job's result as a DataFrame."""
