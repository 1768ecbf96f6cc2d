"""Readers and stores: declared feed schemas, parquet and delimited-text readers, upsert store."""
