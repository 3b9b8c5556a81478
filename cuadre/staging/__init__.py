"""Parse raw text cells into typed rows and combine the five sheets into one ledger."""
