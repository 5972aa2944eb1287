"""Column expressions for calendar attributes, data cleaning, money arithmetic and day bitmaps."""
