"""Gene selection, training, tuning and scoring for many keyed problems at once."""
