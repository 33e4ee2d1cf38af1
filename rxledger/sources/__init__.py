"""sources of rxledger."""
