"""Jobs that analyse invoice payments and collections."""
