"""Models that complement the rule-based analysis, trained on comments or supplied by the user."""
