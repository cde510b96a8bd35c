"""The live processor, and the same queries for many trigger intervals at once."""
