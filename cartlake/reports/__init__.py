"""Sales measures and analyses over the silver and gold tables."""
