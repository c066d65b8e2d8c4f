"""Dashboard reporting: standard reports, measures, trends, estimates and exports."""
