"""Network analysis of links between companies and between municipalities."""
