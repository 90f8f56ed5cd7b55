"""Schema-agnostic DataFrame operators; each takes column names as arguments."""
