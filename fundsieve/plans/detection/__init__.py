"""Detection rules, the alerts they raise, and tools for tuning them."""
