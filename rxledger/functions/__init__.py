"""functions of rxledger."""
