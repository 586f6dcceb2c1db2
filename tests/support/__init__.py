"""Test helpers: input builders, pure-Python reference implementations and result assertions."""
