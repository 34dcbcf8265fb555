"""Feature engineering that builds the model table from raw offers, customers and events."""
