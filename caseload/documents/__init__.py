"""Load documents into typed, keyed tables: parsing, validation, transformation and quarantine."""
