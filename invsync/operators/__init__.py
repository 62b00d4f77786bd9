"""Generic DataFrame operators shared by every entity sync."""
