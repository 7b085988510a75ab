"""Readers and writers: landed tables, Kafka, message tables, text shards."""
