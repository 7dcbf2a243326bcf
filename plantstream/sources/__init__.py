"""Readers for landed sensor data: stream shard records, MQTT landings, archive lines."""
