"""Column helpers: time arithmetic, exact decimals, typed JSON fields, Avro encoding."""
