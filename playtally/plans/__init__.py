"""Jobs that load, build, refresh and maintain tables. All are safe to rerun."""
