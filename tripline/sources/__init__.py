"""Readers: raw monthly files, lake months, stored tables and external tables."""
