"""Models trained on warehouse data. Predictive models train on data before a cutoff date."""
