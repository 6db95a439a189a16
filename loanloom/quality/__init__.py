"""Data quality: validation rules for warehouse loads and checks on the source tables."""
