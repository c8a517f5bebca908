"""Member, contract and cancellation reports in their current, download and legacy versions."""
