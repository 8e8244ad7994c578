"""Column builders: text and phone rules, present dates and report windows, IPv4 numbers,
fixed territory orders, and the funnel metric registries."""
