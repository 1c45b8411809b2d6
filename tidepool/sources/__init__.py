"""Readers for topic archives, Kafka topics, landing directories and announced files."""
