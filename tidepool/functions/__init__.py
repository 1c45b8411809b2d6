"""Column functions and codecs shared by the operators: Avro, JSON and CSV text."""
