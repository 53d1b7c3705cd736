"""Readers and writers: landing folders, the stored ledger, downloads and JSON documents."""
