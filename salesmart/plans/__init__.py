"""DataFrame plans: star builders, marts, reports, checks and refresh chains."""
