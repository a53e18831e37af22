"""Full load pipeline: source extracts to bronze, then silver, then the gold star schema."""
