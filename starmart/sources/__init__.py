"""Reading source tables and the raw feed; storing and publishing the star."""
