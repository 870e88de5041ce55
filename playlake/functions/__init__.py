"""Column-level cleaners: dates, numbers, texts, lists and prices."""
