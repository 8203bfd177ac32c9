"""Jobs that validate and repair the version history and analyze bug lifecycles."""
