"""Common Spark utilities: sessions, shared storage, joins and concurrent writes."""
