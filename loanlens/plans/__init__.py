"""Composed jobs: per-history feature roll-ups, the applicant table, preparation and scoring."""
