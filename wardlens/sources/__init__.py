"""Readers and writers for delivered files, the observation store, exports and SQL files."""
