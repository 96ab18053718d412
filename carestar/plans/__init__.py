"""Query plans: star builders, marts, reports and the warehouse load."""
