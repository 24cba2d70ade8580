"""DataFrame operators for analysis, matching, ranking, feedback and result pages."""
