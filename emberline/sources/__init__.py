"""Readers and writers for tables, CSV folders, saved models and the shared work folder."""
