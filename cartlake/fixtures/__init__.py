"""Small, deterministic, referentially complete bronze samples for the CI merge gate."""
