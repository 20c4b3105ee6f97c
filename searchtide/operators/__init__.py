"""DataFrame transformations for scoping, scoring, aligning, conforming and upserting data."""
