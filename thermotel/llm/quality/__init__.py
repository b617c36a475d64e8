"""Text quality filtering, using heuristic rules or a supervised classifier."""
