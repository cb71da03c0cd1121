"""Training-data operators: cleaning, de-duplicating, scoring, mixing and packing text at cluster scale."""
