"""Load, validate and query a watch list of persons, entities and their links on Spark."""

from watchmill.session import build_session
from watchmill.sources.store import Store, Tables, open_tables

__all__ = ["Store", "Tables", "build_session", "open_tables"]
