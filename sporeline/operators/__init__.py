"""DataFrame-to-DataFrame jobs, grouped by the stage of the workflow they serve."""
