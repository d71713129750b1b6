"""Graph analytics: entity resolution for accounts and market basket analysis for products."""
