"""DataFrame operators: enrichment joins, bucket summaries, rankings and reports."""
