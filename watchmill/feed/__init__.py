"""Parse raw XML records into typed, validated rows. This package does not write to the store."""
