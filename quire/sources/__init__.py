"""Table readers and writers: Parquet tables of the store, text pairs, Avro records."""
