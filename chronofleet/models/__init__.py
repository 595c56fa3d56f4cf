"""Feature engineering, training and scoring for models built on fleet history."""
