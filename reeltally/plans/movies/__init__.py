"""Load, profile, clean and analyse movie catalogue exports."""
