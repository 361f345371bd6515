"""Log readers and writers, JSON and Avro decoders, and table sinks."""
