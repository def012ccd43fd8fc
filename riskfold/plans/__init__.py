"""Plans that compose the operators from the landed tables of one folder."""
