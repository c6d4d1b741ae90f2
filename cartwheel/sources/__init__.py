"""Readers and writers: raw tables, saved runs, the store tables and feature snapshots."""
