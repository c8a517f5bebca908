"""Analytics jobs for revenue, leads, members, advertising credit, renewals, quotes and codes."""
