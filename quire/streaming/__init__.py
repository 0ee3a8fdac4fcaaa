"""Incremental jobs over files arriving in the store, with durable progress."""
