"""Metric plans, one module per family.  Every function takes a `Study`
(and parameters) and returns a lazy DataFrame; none triggers an action."""
