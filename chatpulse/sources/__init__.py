"""Declared schemas, table readers and the Kafka and folder transports."""
