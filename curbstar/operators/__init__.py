"""Generic DataFrame operators with no ticket-specific logic."""
