"""Test data, assertion helpers and single-machine reference implementations."""
