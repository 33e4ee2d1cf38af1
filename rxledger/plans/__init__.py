"""plans of rxledger."""
