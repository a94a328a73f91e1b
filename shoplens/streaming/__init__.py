"""Tables kept up to date while their sources grow."""
