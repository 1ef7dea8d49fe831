"""DataFrame -> DataFrame operators of the hub's weekly data work."""
