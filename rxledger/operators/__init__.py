"""operators of rxledger."""
