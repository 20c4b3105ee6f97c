"""Individual steps of the larger jobs, each run standalone on a full input table."""
