"""streaming of rxledger."""
