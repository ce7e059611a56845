"""Customer jobs: entity resolution and account concentration."""
