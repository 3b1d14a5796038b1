"""Risk limits, PnL reporting and trade surveillance for equity desks, on PySpark."""
