"""Readers with declared schemas, response flatteners and table writers."""
