"""Readers and writers at the edges of the jobs: tables, CSV, text and topics."""
