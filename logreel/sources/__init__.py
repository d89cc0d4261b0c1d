"""Readers for log archives and Kafka topics."""
