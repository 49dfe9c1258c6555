"""Use the fixtures of the other tests."""
