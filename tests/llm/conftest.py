"""The tests of this folder share the session of the other tests."""
