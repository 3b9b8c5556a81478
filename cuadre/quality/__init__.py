"""Data quality tests and monitors for fetches and manually entered data."""
