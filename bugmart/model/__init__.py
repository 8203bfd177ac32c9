"""The analytical model: fact attributes, measure definitions and measure evaluation."""
