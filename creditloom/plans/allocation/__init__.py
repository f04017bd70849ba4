"""Capital allocation across cells defined by segment (grade), purpose and region (state)."""
