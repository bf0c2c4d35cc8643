"""Query plans: rental reports, basic table operations and feed snapshot jobs."""
