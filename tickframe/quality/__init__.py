"""Data quality checks for fetches, deliveries and bars. They report issues but never drop rows."""
