"""Fare models. Each aggregates equivalent trips into weighted rows before fitting."""
