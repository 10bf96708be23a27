"""Merge validated feed rows into the store."""
