"""Reports over stored quotes, responses and averages, implemented as DataFrame transformations."""
