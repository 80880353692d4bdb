"""Machine learning models trained on the staged events and the revenue lake."""
