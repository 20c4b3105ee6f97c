"""The numeric steps that run inside tasks, each on a block of bounded size."""
