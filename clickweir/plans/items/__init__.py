"""Item view analytics: top-N rankings, trends, funnels and recommendations."""
