"""Column expressions for text normalisation, classification, timestamps, exact arithmetic and JSON."""
