"""Incremental processing of arriving meter reads."""
